"""Builders for small test DataFrames. Fields omitted from a row default to null."""

import json
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake import schema

NOW = datetime(2026, 4, 6, 12)
FOOD = "Alimentação e Bebidas"
BUILDING = "Construção Civil e Reformas"
HEALTH = "Saúde e Bem-estar"


def make_arrow_table(rows: list[dict], table_schema: StructType) -> pa.Table:
    unknown_columns = {name for row in rows for name in row} - set(table_schema.names)
    assert not unknown_columns, f"not in the schema: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession, table_schema: StructType, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def notice(
    key: str | None, text: str | None = None, label: str | None = None, **fields
) -> dict:
    return {
        "numero_controle": key,
        "objeto_compra": text,
        "segmento_mei": label,
        **fields,
    }


def stored(spark: SparkSession, *notices: dict) -> DataFrame:
    empty_structs = {"orgao_entidade": {}, "unidade_orgao": {}, "amparo_legal": {}}
    rows = [
        {"store_id": store_id, **empty_structs, **row}
        for store_id, row in enumerate(notices, 1)
    ]
    return make_df(spark, schema.STORED_NOTICES, rows)


def make_record(key: str | None, text: str | None = None, **fields) -> dict:
    return {"numerocontrole": key, "objetocompra": text, **fields}


def make_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a DataFrame of raw records, using argument order as arrival order."""
    rows = [
        {"record_id": record_id, "run_id": 1, "received_at": NOW, **row}
        for record_id, row in enumerate(records, 1)
    ]
    return make_df(spark, schema.RAW_NOTICES, rows)


def sent(key: str | None, text: str | None = None, **fields) -> dict:
    return {"numeroControle": key, "objetoCompra": text, **fields}


def body(*notices: object, left: int = 0) -> str:
    return json.dumps({"data": list(notices), "paginasRestantes": left})


def page(text: str | None, pagina: int = 1, **columns) -> dict:
    return {"body": text, "pagina": pagina, **columns}


def pages(spark: SparkSession, *responses: dict) -> DataFrame:
    """Build a DataFrame of API responses in arrival order, defaulting to one scan and attempt."""
    defaults = {
        "scan_id": 1,
        "run_id": 1,
        "data_inicial": "20260405",
        "data_final": "20260406",
        "modalidade": 1,
        "attempt": 1,
        "fetched_at": NOW,
        "http_status": 200,
    }
    rows = [
        {"page_id": page_id, **defaults, **row}
        for page_id, row in enumerate(responses, 1)
    ]
    return make_df(spark, schema.API_PAGES, rows)


def calls(spark: SparkSession, *entries: tuple[str | None, str | None]) -> DataFrame:
    """Build a DataFrame of model calls from ordered (key, reply) pairs. Null replies are failures."""
    rows = [
        {
            "call_id": call_id,
            "numero_controle": key,
            "called_at": NOW,
            "reply": reply,
            "error_message": "quota" if reply is None else None,
        }
        for call_id, (key, reply) in enumerate(entries, 1)
    ]
    return make_df(spark, schema.MODEL_REPLIES, rows)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of input records reported by Spark's stage metrics."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def contents(notices: DataFrame) -> list[tuple]:
    return collect_sorted_rows(
        notices, "numero_controle", "objeto_compra", "segmento_mei"
    )
