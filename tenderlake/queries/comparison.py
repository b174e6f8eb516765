"""Queries for day-over-day comparison of published notices."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.predicates import has_key, published_on
from tenderlake.plans.comparison import (
    SAMPLE_FIELDS,
    DayComparison,
    compare_days,
    compare_stored_days,
    comparison_history,
)
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import KEY, PUBLISHED

_SAMPLE_FIELDS_SQL = """
numero_controle, objeto_compra, valor_total_estimado, modalidade_nome, unidade_orgao.uf_sigla,
data_encerramento_proposta"""

_NEW_NOTICES_SQL = "FROM stored_notices SEMI JOIN arrived USING (numero_controle)"
_TABLE_DAYS_SQL = sql.daily_diff_ctes("stored_notices")
_DELIVERY_DAYS_SQL = (sql.NORMALIZED, sql.daily_diff_ctes("normalized"))


def _compare_stored_notices(spark: SparkSession, folder: str) -> DayComparison:
    return compare_days(setup.stored(spark, folder), setup.AS_OF)


def _compare_delivered_records(spark: SparkSession, folder: str) -> DayComparison:
    return compare_days(setup.records(spark, folder), setup.AS_OF)


def day_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four day-over-day counts and the ten lowest new keys for stored notices."""
    return _compare_stored_notices(spark, folder).summary


DAY_COMPARISON_SQL = sql.build_query(
    _TABLE_DAYS_SQL,
    """
SELECT *, (SELECT coalesce(string_agg(numero_controle, ',' ORDER BY numero_controle), '')
           FROM (FROM arrived ORDER BY numero_controle LIMIT 10)) AS amostra_novas
FROM day_totals""",
)


def new_notice_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to ten of today's new notices, with their details and a display line."""
    return _compare_stored_notices(spark, folder).sample.select(
        *SAMPLE_FIELDS, "display_line"
    )


NEW_NOTICE_SAMPLE_SQL = sql.build_query(
    _TABLE_DAYS_SQL,
    f"""
SELECT {_SAMPLE_FIELDS_SQL}, {sql.DISPLAY_LINE} {_NEW_NOTICES_SQL}
ORDER BY numero_controle LIMIT 10""",
)


def new_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the notice details for today's new keys in a committed table."""
    table = setup.create_committed_table(spark, folder)
    return table.look_up(compare_stored_days(table, setup.AS_OF).new_keys).select(
        *SAMPLE_FIELDS
    )


NEW_NOTICES_SQL = sql.build_query(
    _TABLE_DAYS_SQL, f"SELECT {_SAMPLE_FIELDS_SQL} {_NEW_NOTICES_SQL}"
)


def published_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored notices whose publication date string starts with today's date."""
    todays_notices = setup.stored(spark, folder).filter(
        published_on(setup.AS_OF.date())
    )
    return todays_notices.select(KEY, PUBLISHED)


PUBLISHED_TODAY_SQL = """
SELECT numero_controle, data_publicacao FROM stored_notices
WHERE starts_with(data_publicacao, '2026-04-06')"""


def records_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed records that have a key and are therefore eligible for comparison."""
    return setup.records(spark, folder).filter(has_key()).select("record_id", KEY)


RECORDS_WITH_KEYS_SQL = sql.build_query(
    sql.NORMALIZED,
    "SELECT record_id, numero_controle FROM normalized WHERE numero_controle <> ''",
)


def day_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify delivered keys as new today, removed since yesterday or present on both days."""
    return _compare_delivered_records(spark, folder).movements


DAY_KEY_CHANGES_SQL = sql.build_query(
    _DELIVERY_DAYS_SQL,
    """
SELECT numero_controle, 'new' AS movement FROM arrived
UNION ALL SELECT numero_controle, 'departed' FROM departed
UNION ALL SELECT numero_controle, 'both' FROM today JOIN yesterday USING (numero_controle)""",
)


def day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four day-over-day counts for delivered records, whose keys can span both days."""
    return _compare_delivered_records(spark, folder).counts


DAY_COUNTS_SQL = sql.build_query(_DELIVERY_DAYS_SQL, "SELECT * FROM day_totals")


def distinct_day_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct keys delivered with today's publication date."""
    return (
        _compare_delivered_records(spark, folder).presence.filter("today").select(KEY)
    )


DISTINCT_DAY_KEYS_SQL = sql.build_query(_DELIVERY_DAYS_SQL, "SELECT * FROM today")


def new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys delivered with today's publication date but never with yesterday's."""
    return _compare_delivered_records(spark, folder).new_keys


NEW_KEYS_SQL = sql.build_query(_DELIVERY_DAYS_SQL, "SELECT * FROM arrived")


def new_key_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest keys from `new_keys`."""
    return _compare_delivered_records(spark, folder).sample_keys


NEW_KEY_SAMPLE_SQL = sql.build_query(
    _DELIVERY_DAYS_SQL, "SELECT * FROM arrived ORDER BY numero_controle LIMIT 10"
)


def departed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys delivered with yesterday's publication date but never with today's."""
    return _compare_delivered_records(spark, folder).departed_keys


DEPARTED_KEYS_SQL = sql.build_query(_DELIVERY_DAYS_SQL, "SELECT * FROM departed")


def day_comparison_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-over-day counts for every publication date, with a seven-day moving average."""
    return comparison_history(setup.records(spark, folder))


DAY_COMPARISON_HISTORY_SQL = sql.build_query(
    sql.NORMALIZED,
    f"""
sets AS (
    SELECT DISTINCT numero_controle, {sql.day("data_publicacao")} AS published FROM normalized
    WHERE numero_controle IS NOT NULL AND published IS NOT NULL),
days AS (
    SELECT coalesce(t.published, y.published + 1) AS publication_day,
        count(y.published) AS total_ontem, count(t.published) AS total_hoje,
        count(*) FILTER (y.published IS NULL) AS novas_oportunidades,
        count(*) FILTER (t.published IS NULL) AS encerradas
    FROM sets t FULL JOIN sets y
        ON t.numero_controle = y.numero_controle AND t.published = y.published + 1
    GROUP BY ALL)""",
    """
SELECT *, (SELECT count(*) / 7 FROM sets
           WHERE published BETWEEN publication_day - 6 AND publication_day) AS week_average
FROM days""",
)
