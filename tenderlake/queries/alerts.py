"""Queries for current and historical deadline alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from tenderlake.arguments import DEFAULT_ALERT_DAYS
from tenderlake.functions.dates import (
    format_compact_date,
    add_days,
    format_timestamp_seconds,
)
from tenderlake.functions.display import (
    format_alert_detail,
    format_alert_title,
    format_sample_line,
)
from tenderlake.operators.normalize import flatten, project
from tenderlake.plans.alerts import (
    ALERT_FIELDS,
    Alerts,
    audit_deadline_formats,
    find_alerts,
    find_stored_alerts,
)
from tenderlake.plans.runs import alert_history, find_missed_alerts
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import DEADLINE, KEY

_RANK_SQL = """
row_number() OVER (ORDER BY data_encerramento_proposta, numero_controle NULLS FIRST)
    AS alert_rank"""

_LINES_SQL = f"""
'  [' || coalesce(unidade_orgao.uf_sigla, '??') || '] '
    || coalesce(nullif(left(objeto_compra, 70), ''), 'N/A') AS title_line,
'        Encerra: ' || coalesce(data_encerramento_proposta, 'N/A') || '  |  Valor est.: R$ '
    || {sql.format_currency("valor_total_estimado")} AS detail_line"""

_RUN_TABLES_SQL = (
    sql.RECORDS,
    sql.RESOLVED_RUNS,
    """
run_tables AS (
    SELECT f.run_id, r.numero_controle,
        arg_max_null(r.data_encerramento_proposta BETWEEN f.alert_from AND f.alert_to, r.record_id)
            AS alerts
    FROM resolved_runs f JOIN records r ON r.run_id <= f.run_id
    GROUP BY ALL)""",
)


def _load_alerts(spark: SparkSession, folder: str) -> Alerts:
    return find_alerts(setup.stored(spark, folder), setup.AS_OF)


def deadline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return notices with a proposal deadline within seven days, ranked by earliest deadline."""
    return _load_alerts(spark, folder).ranked.select(
        KEY, "alert_rank", *ALERT_FIELDS[1:]
    )


DEADLINE_ALERTS_SQL = f"""
SELECT numero_controle, {_RANK_SQL}, objeto_compra, data_encerramento_proposta,
    valor_total_estimado, modalidade_nome, unidade_orgao.municipio_nome, unidade_orgao.uf_sigla
FROM stored_notices WHERE {sql.CLOSES_SOON}"""


def deadline_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Read the key and deadline of notices closing within seven days from a committed table."""
    table = setup.create_committed_table(spark, folder)
    return find_stored_alerts(table, setup.AS_OF).closing.select(KEY, DEADLINE)


DEADLINE_RANGE_FILTER_SQL = f"""
SELECT numero_controle, data_encerramento_proposta FROM stored_notices WHERE {sql.CLOSES_SOON}"""


def deadline_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the key, deadline and rank of each alert."""
    return _load_alerts(spark, folder).ranked.select(KEY, DEADLINE, "alert_rank")


DEADLINE_SORT_SQL = f"""
SELECT numero_controle, data_encerramento_proposta, {_RANK_SQL}
FROM stored_notices WHERE {sql.CLOSES_SOON}"""


def alert_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of deadline alerts."""
    return _load_alerts(spark, folder).summary


ALERT_COUNT_SQL = (
    f"SELECT count(*) AS total_alertas FROM stored_notices WHERE {sql.CLOSES_SOON}"
)


def alert_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format each deadline alert as a title line and a detail line for the alert report."""
    return _load_alerts(spark, folder).lines


ALERT_REPORT_LINES_SQL = f"""
SELECT numero_controle, {_LINES_SQL} FROM stored_notices WHERE {sql.CLOSES_SOON}"""


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format the alert lines and the new-notice display line for every stored notice."""
    return setup.stored(spark, folder).select(
        KEY,
        format_alert_title().alias("title_line"),
        format_alert_detail().alias("detail_line"),
        format_sample_line().alias("display_line"),
    )


REPORT_LINES_SQL = (
    f"SELECT numero_controle, {_LINES_SQL}, {sql.DISPLAY_LINE} FROM stored_notices"
)


def nested_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the alert fields of every notice. Other struct fields are pruned from the read."""
    return flatten(project(setup.stored(spark, folder), *ALERT_FIELDS))


NESTED_PROJECTION_SQL = sql.build_query(
    sql.STORED,
    """
SELECT numero_controle, objeto_compra, data_encerramento_proposta, valor_total_estimado,
    modalidade_nome, unidade_orgao_municipio_nome, unidade_orgao_uf_sigla
FROM stored""",
)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a run's alert bounds, comparison dates and window as of each record's arrival."""
    received_at = col("received_at")
    today = received_at.cast("date")
    yesterday = date_sub(today, 1)
    return setup.records(spark, folder).select(
        "record_id",
        format_timestamp_seconds(received_at).alias("alert_from"),
        format_timestamp_seconds(add_days(received_at, DEFAULT_ALERT_DAYS)).alias(
            "alert_to"
        ),
        yesterday.cast("string").alias("yesterday"),
        today.cast("string").alias("today"),
        format_compact_date(yesterday).alias("window_start"),
        format_compact_date(today).alias("window_end"),
    )


DATE_BOUNDS_SQL = f"""
SELECT record_id, {sql.format_iso_timestamp("received_at")} AS alert_from,
    {sql.format_iso_timestamp("received_at + INTERVAL 7 DAY")} AS alert_to,
    strftime(received_at - INTERVAL 1 DAY, '%Y-%m-%d') AS yesterday,
    strftime(received_at, '%Y-%m-%d') AS today,
    strftime(received_at - INTERVAL 1 DAY, '%Y%m%d') AS window_start,
    strftime(received_at, '%Y%m%d') AS window_end
FROM raw_notices"""


def deadline_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return notices where comparing deadlines as strings causes a false or missed alert."""
    return audit_deadline_formats(setup.stored(spark, folder), setup.AS_OF)


DEADLINE_FORMAT_AUDIT_SQL = sql.build_query(
    rf"""
pieces AS (
    SELECT numero_controle, data_encerramento_proposta,
        coalesce({sql.CLOSES_SOON}, false) AS text_alert,
        regexp_extract(data_encerramento_proposta,
            '^(\d{{4}}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?)'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['on_day', 'at_time', 'sign', 'hours', 'minutes']) AS p
    FROM stored_notices),
parsed AS (
    SELECT *,
        coalesce(try_cast(p.hours AS INTEGER) * 60 + try_cast(p.minutes AS INTEGER), 0) AS shift,
        CASE WHEN shift <= 18 * 60 THEN
            try_cast(p.on_day || ' ' || coalesce(nullif(p.at_time, ''), '00:00:00') AS TIMESTAMP)
                - to_minutes(if(p.sign = '-', -shift, shift)) END AS deadline_utc,
        coalesce(deadline_utc BETWEEN '2026-04-06 12:00:00' AND '2026-04-13 12:00:00', false)
            AS time_alert
    FROM pieces)""",
    """
SELECT numero_controle, data_encerramento_proposta, deadline_utc, text_alert, time_alert
FROM parsed WHERE text_alert <> time_alert""",
)


def alerts_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count each past run's deadline alerts, replayed against the notices as of that run."""
    return alert_history(setup.records(spark, folder), setup.runs(spark, folder))


ALERTS_PER_RUN_SQL = sql.build_query(
    _RUN_TABLES_SQL,
    """
SELECT run_id, count(t.run_id) AS known_notices, count(*) FILTER (alerts) AS total_alertas,
    count(*) FILTER (first_run = run_id) AS first_alerts
FROM flow_runs LEFT JOIN (
    SELECT *, min(run_id) FILTER (alerts) OVER (PARTITION BY numero_controle) AS first_run
    FROM run_tables) t USING (run_id)
GROUP BY run_id""",
)


def missed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return notices that closed without an alert in any run, with the reason."""
    return find_missed_alerts(
        setup.records(spark, folder), setup.runs(spark, folder), setup.AS_OF
    )


MISSED_ALERTS_SQL = sql.build_query(
    _RUN_TABLES_SQL,
    f"""
SELECT *, if(data_encerramento_proposta < {sql.format_iso_timestamp("first_received_at")},
             'arrived_late', 'not_covered') AS reason
FROM (
    SELECT numero_controle,
        arg_max_null(data_encerramento_proposta, record_id) AS data_encerramento_proposta,
        min(received_at) AS first_received_at
    FROM records WHERE numero_controle IS NOT NULL GROUP BY ALL)
ANTI JOIN (SELECT * FROM run_tables WHERE alerts) USING (numero_controle)
WHERE {sql.day("data_encerramento_proposta")} IS NOT NULL
    AND data_encerramento_proposta < {sql.NOW}""",
)
