"""Streaming queries that process all available input and return the written output."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.normalize import normalize
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import DEADLINE, KEY, LABEL
from tenderlake.sources.dataset import Dataset
from tenderlake.sources.workspace import make_temp_path
from tenderlake.streaming.health import (
    track_time_to_label,
    monitor_fetch_health,
    monitor_model_health,
)
from tenderlake.streaming.notices import (
    alert_on_arrival,
    announce_new_notices,
    label_on_arrival,
)
from tenderlake.streaming.totals import count_publications, track_open_totals


def _read_normalized_stream(spark: SparkSession, folder: str) -> DataFrame:
    return normalize(Dataset(spark, folder).stream("raw_notices"))


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).stream("model_replies")


def stream_new_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one event for each notice that is not yet in the table."""
    output = make_temp_path(spark, "stream")
    job = announce_new_notices(
        _read_normalized_stream(spark, folder), setup.stored(spark, folder), output
    )
    return job.catch_up()


STREAM_NEW_NOTICES_SQL = sql.build_query(
    sql.RECORDS,
    """
SELECT numero_controle, record_id, received_at, objeto_compra, data_encerramento_proposta
FROM records ANTI JOIN stored_notices USING (numero_controle)
WHERE numero_controle IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY numero_controle)""",
)


def stream_deadline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per notice and deadline, for deadlines within seven days of arrival."""
    job = alert_on_arrival(
        _read_normalized_stream(spark, folder), make_temp_path(spark, "stream")
    )
    return job.catch_up().select(KEY, DEADLINE)


STREAM_DEADLINE_ALERTS_SQL = sql.build_query(
    sql.NORMALIZED,
    f"""
SELECT DISTINCT numero_controle, data_encerramento_proposta FROM normalized
WHERE data_encerramento_proposta
    BETWEEN {sql.format_iso_timestamp("received_at")} AND {sql.format_iso_timestamp("received_at + INTERVAL 7 DAY")}""",
)


def stream_daily_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running notice and delivery counts per publication day and procurement method."""
    return count_publications(
        _read_normalized_stream(spark, folder), make_temp_path(spark, "stream")
    ).catch_up()


STREAM_DAILY_PUBLICATIONS_SQL = sql.build_query(
    sql.RECORDS,
    f"""
SELECT publication_day, modalidade_id, count(DISTINCT numero_controle) AS notices,
    count(*) AS deliveries,
    count(*) FILTER (received_at::DATE - publication_day > 1) AS late_deliveries
FROM (SELECT *, {sql.day("data_publicacao")} AS publication_day FROM records)
WHERE numero_controle IS NOT NULL AND publication_day IS NOT NULL GROUP BY ALL""",
)


def stream_open_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and estimated value of open notices per state, after all updates."""
    output = make_temp_path(spark, "stream")
    return track_open_totals(
        _read_normalized_stream(spark, folder), setup.AS_OF, output
    ).catch_up()


STREAM_OPEN_TOTALS_SQL = sql.build_query(
    sql.LATEST_RECORDS,
    f"""
SELECT unidade_orgao_uf_sigla AS uf_sigla, count(*) AS open_notices,
    coalesce(sum(valor_total_estimado), 0) AS estimated_total
FROM winners WHERE numero_controle IS NOT NULL AND {sql.IS_OPEN} GROUP BY ALL""",
)


def stream_categorize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incoming notice's label and outcome: already stored, newly labelled or failed."""
    job = label_on_arrival(
        _read_normalized_stream(spark, folder),
        setup.stored(spark, folder),
        setup.create_recorded_labeller(spark, folder),
        make_temp_path(spark, "stream"),
    )
    return job.catch_up().select(KEY, "outcome", LABEL)


STREAM_CATEGORIZE_SQL = sql.build_query(
    sql.NORMALIZED,
    f"""
SELECT numero_controle,
    CASE WHEN s.segmento_mei IS NOT NULL THEN 'kept' WHEN reply IS NOT NULL THEN 'labelled'
         ELSE 'error' END AS outcome,
    coalesce(s.segmento_mei, {sql.parse_label("reply")}) AS segmento_mei
FROM (SELECT DISTINCT numero_controle FROM normalized
      WHERE numero_controle IS NOT NULL AND objeto_compra IS NOT NULL)
LEFT JOIN stored_notices s USING (numero_controle)
LEFT JOIN (SELECT numero_controle, arg_min_null(reply, call_id) AS reply FROM model_replies
           GROUP BY ALL) USING (numero_controle)""",
)


def stream_time_to_label(spark: SparkSession, folder: str) -> DataFrame:
    """Report which notices were labelled within 24 hours of first arrival, and the latency."""
    output = make_temp_path(spark, "stream")
    return track_time_to_label(
        _read_normalized_stream(spark, folder), _calls(spark, folder), output
    ).catch_up()


STREAM_TIME_TO_LABEL_SQL = sql.build_query(
    sql.NORMALIZED,
    """
SELECT n.numero_controle, first_received_at, min(called_at) AS labelled_at,
    (epoch_us(labelled_at) - epoch_us(first_received_at)) // 1000000 AS wait_seconds
FROM (SELECT numero_controle, min(received_at) AS first_received_at FROM normalized
      WHERE numero_controle IS NOT NULL GROUP BY ALL) n
LEFT JOIN model_replies c ON c.numero_controle = n.numero_controle AND reply IS NOT NULL
    AND called_at BETWEEN first_received_at AND first_received_at + INTERVAL 24 HOUR
GROUP BY n.numero_controle, first_received_at""",
)


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count API timeouts, HTTP errors, malformed bodies and retries per ten-minute window."""
    pages = Dataset(spark, folder).stream("api_pages")
    return monitor_fetch_health(pages, make_temp_path(spark, "stream")).catch_up()


STREAM_FETCH_HEALTH_SQL = sql.build_query(
    sql.VALIDATED_PAGES,
    """
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (attempt > 1) AS retry_responses,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) FILTER (http_status < 400 AND NOT good) AS bad_bodies,
    sum(elements)::BIGINT AS records
FROM judged GROUP BY ALL""",
)


def stream_model_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count model calls, failures and unusable replies over a one-hour sliding window."""
    output = make_temp_path(spark, "stream")
    return monitor_model_health(
        _calls(spark, folder), output, setup.segments(spark, folder)
    ).catch_up()


STREAM_MODEL_HEALTH_SQL = sql.build_query(
    sql.CALLS,
    """
windowed AS (
    SELECT reply, time_bucket(INTERVAL 15 MINUTE, called_at)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        EXISTS (FROM segment_taxonomy WHERE contains(lower(reply), lower(segmento))) AS usable
    FROM calls)""",
    """
SELECT window_start, count(*) AS calls, count(*) - count(reply) AS failures,
    count(reply) FILTER (NOT usable) AS fallbacks, failures / count(*) AS failure_rate,
    count(*) > 9000 AS over_limit
FROM windowed GROUP BY window_start""",
)
