"""Queries that load, validate, rebuild and export the notice table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from tenderlake.arguments import DEFAULT_MODALITY, Request
from tenderlake.fieldmap import FieldMap
from tenderlake.operators.keys import find_duplicate_keys
from tenderlake.operators.merge import latest_records_with_counts
from tenderlake.operators.normalize import cleaned_key, flatten, project
from tenderlake.plans.comparison import SAMPLE_FIELDS
from tenderlake.plans.ingest import backfill, ingest, merge_records, restore
from tenderlake.plans.repair import deduplicate_keys
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import DEADLINE, ESTIMATE, KEY, LABEL, STATUS, TEXT
from tenderlake.sources.documents import export_documents, read_documents
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.workspace import make_temp_path
from tenderlake.streaming.ingest import replay_archive

REQUEST = Request("20260401", "20260406", DEFAULT_MODALITY)
RESTORE_POINT = datetime(2026, 3, 25, 12)
DELIVERIES = 3
SCANNED_DAYS = 7
FIELD_MAP = FieldMap.with_changes(
    {
        "data_publicacao": "dataInclusao",
        "unidade_orgao.zona_rural": {
            "source": "unidadeOrgao.zonaRural",
            "kind": "flag",
        },
        "fontes_recurso": {"source": "fontesRecurso[].codigo", "kind": "integer"},
    }
)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one publication window and return the resulting notice table."""
    table, output = setup.create_deduplicated_table(spark, data_dir)
    ingest(setup.create_recorded_transport(spark, data_dir), REQUEST, table, output)
    return flatten(table.read())


INGEST_JOB_SQL = sql.build_query(
    sql.latest_page_records(sql.in_window("20260401", "20260406")),
    sql.MERGED,
    f"SELECT {sql.ALL_FIELDS}, segmento_mei FROM merged",
)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load as `ingest_job` and return its scan and record counts."""
    table, output = setup.create_deduplicated_table(spark, data_dir)
    return ingest(
        setup.create_recorded_transport(spark, data_dir), REQUEST, table, output
    ).counts()


INGEST_SUMMARY_SQL = sql.build_query(
    sql.ELEMENTS,
    f"""
SELECT count(DISTINCT scan_id) AS scans,
    count(DISTINCT scan_id) FILTER (NOT complete) AS failed_scans,
    count(page_id) AS raw_records_count, count(page_id) AS transformed_records_count,
    count(page_id) AS processed_records_count
FROM (SELECT * FROM scans WHERE {sql.in_window("20260401", "20260406")})
LEFT JOIN elements USING (scan_id)""",
)


def extraction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of scan, raw record and transformed record counts across all landed pages."""
    return ingest(setup.create_recorded_transport(spark, data_dir), Request()).counts()


EXTRACTION_TOTALS_SQL = sql.build_query(
    sql.ELEMENTS,
    """
SELECT count(DISTINCT scan_id) AS scans,
    count(DISTINCT scan_id) FILTER (NOT complete) AS failed_scans,
    count(page_id) AS raw_records_count, count(page_id) AS transformed_records_count
FROM scans LEFT JOIN elements USING (scan_id)""",
)


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table from all landed runs and return each run's load report."""
    table, output = setup.create_deduplicated_table(spark, data_dir)
    return backfill(setup.pages(spark, data_dir), table, output)


INGEST_BACKFILL_SQL = sql.build_query(
    sql.DEDUPLICATED,
    sql.DELIVERED,
    f"""
run_keys AS (
    SELECT run_id,
        NOT EXISTS (FROM stored_notices s WHERE {sql.keys_equal("s", "k")})
        AND run_id = min(run_id) OVER (PARTITION BY numero_controle) AS is_new
    FROM (SELECT DISTINCT run_id, numero_controle FROM delivered) k)""",
    """
SELECT run_id,
    (SELECT count(*) FROM scans WHERE run_id = r.run_id AND NOT complete) AS failed_scans,
    (SELECT count(*) FROM elements WHERE run_id = r.run_id) AS processed_records_count,
    (SELECT count(*) FROM run_keys WHERE run_id = r.run_id AND is_new) AS inserted_keys,
    (SELECT count(*) FROM run_keys WHERE run_id = r.run_id AND NOT is_new) AS updated_keys,
    (SELECT count(*) FROM run_keys WHERE run_id <= r.run_id AND is_new)
        + (SELECT count(*) FROM repaired) AS table_rows
FROM (SELECT DISTINCT run_id FROM api_pages) r""",
)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pages into the notice table, restarting between deliveries, and return it."""
    table, output = setup.create_deduplicated_table(spark, data_dir)
    landing = PageLanding(spark, f"{output}/landing")
    return flatten(
        replay_archive(setup.pages(spark, data_dir), landing, table, output, DELIVERIES)
    )


INCREMENTAL_INGEST_SQL = sql.build_query(
    sql.latest_page_records(),
    sql.MERGED,
    f"SELECT {sql.ALL_FIELDS}, segmento_mei FROM merged",
)


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per notice, equivalent to an initial load into an empty table."""
    return flatten(latest_records_with_counts(setup.read_raw_notices(spark, data_dir)))


LAST_WRITE_WINS_SQL = sql.build_query(
    sql.RECORDS,
    f"""
SELECT {sql.ALL_FIELDS}, record_id, count(*) OVER notice AS deliveries
FROM records WINDOW notice AS (PARTITION BY numero_controle)
QUALIFY record_id = max(record_id) OVER notice""",
)


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw records and return the notice table with each row's merge action."""
    table, _ = setup.create_deduplicated_table(spark, data_dir)
    return flatten(
        merge_records(setup.read_raw_notices(spark, data_dir), table).drop("record_id")
    )


UPSERT_MERGE_SQL = sql.build_query(
    sql.LATEST_RECORDS,
    sql.MERGED,
    f"SELECT {sql.ALL_FIELDS}, segmento_mei, merge_action FROM merged",
)


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the notice table as of the restore point."""
    table, _ = setup.create_deduplicated_table(spark, data_dir)
    restored_df = restore(
        table.read(), setup.read_raw_notices(spark, data_dir), RESTORE_POINT, table
    )
    return restored_df.select(KEY, "record_id", TEXT, ESTIMATE, STATUS, DEADLINE, LABEL)


TABLE_AS_OF_SQL = sql.build_query(
    sql.RECORDS,
    """
winners AS (
    SELECT * FROM records WHERE received_at <= TIMESTAMP '2026-03-25 12:00:00'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY numero_controle))""",
    sql.MERGED,
    """
SELECT numero_controle, record_id, objeto_compra, valor_total_estimado, situacao_compra_id,
    data_encerramento_proposta, segmento_mei
FROM merged""",
)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would make the stored or raw notices an invalid load target."""

    def report_duplicates(table_name: str, notices: DataFrame) -> DataFrame:
        return find_duplicate_keys(notices).select(
            lit(table_name).alias("table_name"), KEY, "row_count"
        )

    return report_duplicates("stored_notices", setup.stored(spark, data_dir)).union(
        report_duplicates("raw_notices", setup.records(spark, data_dir))
    )


UNIQUE_KEY_CHECK_SQL = sql.build_query(
    sql.NORMALIZED,
    """
SELECT table_name, numero_controle, count(*) AS row_count
FROM (SELECT 'stored_notices' AS table_name, numero_controle FROM stored_notices
      UNION ALL SELECT 'raw_notices', numero_controle FROM normalized)
GROUP BY ALL HAVING count(*) > 1""",
)


def key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored rows by key and report which are kept for loading or quarantined."""
    table, output = setup.create_seeded_table(spark, data_dir)
    outcomes = deduplicate_keys(setup.stored(spark, data_dir), table, output).rows
    return outcomes.select("store_id", KEY, "outcome", "kept_store_id", TEXT, LABEL)


KEY_REPAIR_SQL = """
SELECT store_id, numero_controle, if(store_id = kept_store_id, 'kept', 'set_aside') AS outcome,
    kept_store_id, objeto_compra, segmento_mei
FROM (SELECT *, max(store_id) OVER (PARTITION BY numero_controle) AS kept_store_id
      FROM stored_notices)"""


def field_map_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pages with one field remapped and two added, and return the resulting table."""
    table, output = setup.create_deduplicated_table(spark, data_dir)
    ingest(
        setup.create_recorded_transport(spark, data_dir),
        Request(),
        table,
        output,
        field_map=FIELD_MAP,
    )
    notices = flatten(table.read(deliveries=LongType())).fillna({"deliveries": 0})
    added_cols = ("unidade_orgao_zona_rural", "fontes_recurso")
    return notices.select(
        KEY, TEXT, "data_publicacao", *added_cols, LABEL, "deliveries"
    )


def _mapped_field_sql(path: str) -> str:
    field = next(field for field in FIELD_MAP.fields if field.path == path)
    source_expr = f"(element ->> '$.{field.json_path.replace('[]', '[*]')}')"
    list_expr = f"nullif(array_to_string([{sql.convert_field(field, 'item')} FOR item IN {source_expr}], ','), '')"
    return f"{list_expr if field.is_list else sql.convert_field(field, source_expr)} AS {field.flat_name}"


FIELD_MAP_INGEST_SQL = sql.build_query(
    sql.ELEMENTS,
    sql.DEDUPLICATED,
    f"""
winners AS (
    SELECT {", ".join(map(_mapped_field_sql, (KEY, TEXT, "data_publicacao")))},
        {_mapped_field_sql("unidade_orgao.zona_rural")}, {_mapped_field_sql("fontes_recurso")},
        count(*) OVER (PARTITION BY numero_controle) AS deliveries
    FROM elements
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle
        ORDER BY run_id DESC, page_id DESC, page_position DESC) = 1)""",
    f"""
SELECT w.* EXCLUDE deliveries, s.segmento_mei, deliveries
FROM winners w LEFT JOIN repaired s ON {sql.keys_equal("w", "s")}
UNION ALL
SELECT numero_controle, objeto_compra, data_publicacao, NULL, NULL, segmento_mei, 0
FROM repaired s ANTI JOIN winners w ON {sql.keys_equal("w", "s")}""",
)


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected nested fields from a committed table for notices published in the past week."""
    table, _ = setup.create_deduplicated_table(spark, data_dir)
    dates = [
        setup.AS_OF.date() - timedelta(days=offset) for offset in range(SCANNED_DAYS)
    ]
    return flatten(project(table.published_on(dates), *SAMPLE_FIELDS))


STORE_SCAN_SQL = sql.build_query(
    sql.DEDUPLICATED,
    f"""
SELECT {", ".join(path.replace(".", "_") for path in SAMPLE_FIELDS)} FROM repaired
WHERE {sql.day("data_publicacao")} BETWEEN DATE '2026-03-31' AND DATE '2026-04-06'""",
)


def notice_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored notices whose keys appear in the latest run."""
    table = setup.create_deduplicated_table(spark, data_dir)[0]
    raw_df = setup.read_raw_notices(spark, data_dir)
    latest_run_df = raw_df.filter(
        col("run_id") == raw_df.agg(F.max("run_id")).first()[0]
    )
    matched_df = table.look_up(latest_run_df.select(cleaned_key().alias(KEY)))
    return matched_df.select(KEY, TEXT, ESTIMATE, STATUS, DEADLINE, LABEL)


NOTICE_LOOKUP_SQL = sql.build_query(
    sql.DEDUPLICATED,
    sql.NORMALIZED,
    f"""
SELECT numero_controle, objeto_compra, valor_total_estimado, situacao_compra_id,
    data_encerramento_proposta, segmento_mei
FROM repaired s
SEMI JOIN (FROM normalized QUALIFY run_id = max(run_id) OVER ()) r ON {sql.keys_equal("s", "r")}""",
)


def store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the notice table as JSON documents partitioned by month, then read it back."""
    path = make_temp_path(spark, "export")
    export_documents(setup.stored(spark, data_dir), path)
    return flatten(read_documents(spark, path))


STORE_EXPORT_SQL = sql.build_query(
    sql.STORED,
    f"""
SELECT {sql.ALL_FIELDS}, segmento_mei, {sql.month("data_publicacao")} AS publication_month
FROM stored""",
)
