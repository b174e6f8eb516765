"""Queries that run several jobs sequentially against one table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType

from tenderlake.operators.joins import union_by_name
from tenderlake.plans.daily import DailyReport, run_daily
from tenderlake.plans.digest import publish_digest
from tenderlake.plans.drill import run_with_injected_crashes
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import DEADLINE, ESTIMATE, KEY, LABEL, TEXT
from tenderlake.sources.tables import NoticeTable

_DAILY_WINDOW_SQL = sql.in_window("20260405", "20260406")
_DAILY_SQL = (
    sql.latest_page_records(_DAILY_WINDOW_SQL),
    sql.MERGED,
    sql.first_replies("merged"),
)


def _build_daily_flow(
    spark: SparkSession, folder: str, output: str
) -> Callable[[NoticeTable], DailyReport]:
    transport = setup.create_recorded_transport(spark, folder)
    labeller = setup.create_recorded_labeller(spark, folder)
    return partial(
        run_daily, transport, labeller=labeller, output=output, as_of=setup.AS_OF
    )


def daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion, alerts, day comparison and labelling, and return the combined summary."""
    table, output = setup.create_deduplicated_table(spark, folder)
    return _build_daily_flow(spark, folder, output)(table).summary


DAILY_FLOW_SQL = sql.build_query(
    _DAILY_SQL,
    sql.daily_diff_ctes("merged"),
    f"""
SELECT '20260405 → 20260406' AS periodo, loaded AS raw_records_count,
    loaded AS transformed_records_count, loaded AS processed_records_count,
    (SELECT count(*) FROM merged WHERE {sql.CLOSES_SOON}) AS total_alertas,
    total_ontem, total_hoje, novas_oportunidades, encerradas,
    (SELECT count(*) FROM answers) AS total_processados,
    (SELECT count(reply) FROM answers) AS categorizados,
    (SELECT count(*) - count(reply) FROM answers) AS erros
FROM (SELECT *, (SELECT count(*) FROM elements WHERE {_DAILY_WINDOW_SQL}) AS loaded
      FROM day_totals)""",
)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the daily flow's counts to one row per stage and measure, for monitoring."""
    table, output = setup.create_deduplicated_table(spark, folder)
    report = _build_daily_flow(spark, folder, output)(table)
    period = lit(report.request.period)
    stage_dfs = (
        counts.select(period.alias("periodo"), lit(stage).alias("stage"), "*")
        for stage, counts in report.stage_counts.items()
    )
    return union_by_name(
        *(
            df.unpivot(["periodo", "stage"], None, "measure", "value")
            for df in stage_dfs
        )
    )


DAILY_SUMMARY_SQL = f"""
SELECT periodo,
    CASE WHEN measure LIKE '%records_count' THEN 'etl'
         WHEN measure = 'total_alertas' THEN 'alertas_prazo'
         WHEN measure IN ('total_processados', 'categorizados', 'erros') THEN 'categorizacao_mei'
         ELSE 'comparacao_temporal' END AS stage,
    measure, value
FROM (UNPIVOT ({DAILY_FLOW_SQL}) ON COLUMNS(* EXCLUDE periodo) INTO NAME measure VALUE value)"""


def daily_flow_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table after the daily flow crashes before each of its two commits and restarts."""
    table, output = setup.create_deduplicated_table(spark, folder)
    run_with_injected_crashes(_build_daily_flow(spark, folder, output), table)
    notices = table.read(newly_labelled=BooleanType()).fillna({"newly_labelled": False})
    return notices.select(KEY, TEXT, ESTIMATE, DEADLINE, LABEL, "newly_labelled")


DAILY_FLOW_RESTART_SQL = sql.build_query(
    _DAILY_SQL,
    f"""
SELECT n.numero_controle, objeto_compra, valor_total_estimado, data_encerramento_proposta,
    coalesce(n.segmento_mei, a.segmento_mei) AS segmento_mei,
    a.segmento_mei IS NOT NULL AS newly_labelled
FROM merged n
LEFT JOIN answers a ON {sql.keys_equal("n", "a")} AND n.store_id IS NOT DISTINCT FROM a.store_id""",
)


def segment_alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Load and label notices, then aggregate those closing within a week by segment and state."""
    table, output = setup.create_deduplicated_table(spark, folder)
    labeller = setup.create_recorded_labeller(spark, folder)
    return publish_digest(
        setup.read_raw_notices(spark, folder), table, labeller, output, setup.AS_OF
    )


SEGMENT_ALERT_DIGEST_SQL = sql.build_query(
    sql.LATEST_RECORDS,
    sql.MERGED,
    sql.FIRST_SUCCESSES,
    f"""
SELECT coalesce(n.segmento_mei, CASE WHEN objeto_compra IS NOT NULL THEN s.label END)
        AS segmento_mei,
    unidade_orgao_uf_sigla AS uf_sigla, count(*) AS alerts,
    count(*) FILTER (starts_with(data_publicacao, '2026-04-06')) AS new_today,
    coalesce(sum(valor_total_estimado), 0) AS estimated_total,
    min(data_encerramento_proposta) AS next_deadline,
    first(n.numero_controle ORDER BY data_encerramento_proposta, n.numero_controle NULLS LAST)
        AS next_notice
FROM merged n LEFT JOIN first_successes s ON {sql.keys_equal("n", "s")}
WHERE {sql.CLOSES_SOON}
GROUP BY 1, 2""",
)
