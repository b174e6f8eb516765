"""Queries for extracting API pages and normalizing them into typed notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderlake.arguments import Request
from tenderlake.operators.keys import earliest_per_key
from tenderlake.operators.normalize import flatten, normalize
from tenderlake.operators.scans import delivered_records, scan_outcomes, walk_scans
from tenderlake.plans.extract import extract
from tenderlake.plans.ingest import ingest
from tenderlake.plans.runs import records_in_windows
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import FIELDS, FieldKind
from tenderlake.sources.channels import RecordedChannel
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.transports import SCAN, HttpTransport
from tenderlake.sources.versions import VersionedFolder
from tenderlake.sources.workspace import make_temp_path

_TOP_LEVEL_COLUMNS = [field.flat_name for field in FIELDS if "." not in field.path]
_NESTED_COLUMNS = [field.flat_name for field in FIELDS if "." in field.path]
_TEXT_COLUMNS = [field.flat_name for field in FIELDS if field.kind is FieldKind.TEXT]


def _scan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return scan_outcomes(
        walk_scans(setup.create_recorded_transport(spark, folder).fetch(Request()))
    )


def api_page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each scan reached its last page, and write a report with failure reasons."""
    report_store = VersionedFolder(spark, make_temp_path(spark, "scans"))
    report = report_store.save(_scan_outcomes(spark, folder))
    return report.select(
        "scan_id", "outcome", "attempts", "used_attempt", "pages_read", "records"
    )


API_PAGE_SCAN_SQL = sql.build_query(
    sql.SCANNED_PAGES,
    """
SELECT p.scan_id, if(count(w.page_id) > 0, 'complete', 'failed') AS outcome,
    count(DISTINCT p.attempt) AS attempts, min(w.attempt) AS used_attempt,
    count(DISTINCT w.pagina) AS pages_read, coalesce(sum(w.elements), 0)::BIGINT AS records
FROM api_pages p LEFT JOIN walked w USING (page_id)
GROUP BY p.scan_id""",
)


def source_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every landed scan against its recorded responses and return the request log."""
    pages = setup.pages(spark, folder)
    output = make_temp_path(spark, "extract")
    transport = HttpTransport(
        "https://fonte.example/api/",
        PageLanding(spark, f"{output}/landing"),
        "/v1/avisos",
        {"tamanhoPagina": 10, "origem": "carga diária"},
        retry_delay=0,
        channel=RecordedChannel(pages),
    )
    scans = earliest_per_key(pages.select("page_id", *SCAN), "scan_id", "page_id")
    return extract(transport, scans, output).requests.select(
        "scan_id",
        "attempt",
        "pagina",
        "run_id",
        "url",
        "http_status",
        "scan_failed",
        "run_failed",
    )


SOURCE_EXTRACT_SQL = sql.build_query(
    sql.SCANNED_PAGES,
    """
answers AS (
    SELECT * FROM judged
    QUALIFY row_number() OVER (PARTITION BY scan_id, attempt, pagina ORDER BY page_id) = 1),
requests(scan_id, attempt, pagina) AS (
    SELECT scan_id, 1, 1 FROM scans
    UNION ALL
    SELECT scan_id, if(good, attempt, attempt + 1), if(good, pagina + 1, 1)
    FROM requests LEFT JOIN answers USING (scan_id, attempt, pagina)
    WHERE if(good, NOT is_last, attempt < 3))""",
    """
SELECT *, bool_or(scan_failed) OVER (PARTITION BY run_id) AS run_failed
FROM (
    SELECT scan_id, attempt, pagina, s.run_id,
        'https://fonte.example/api/v1/avisos?codigoModalidadeContratacao=' || s.modalidade
            || '&dataFinal=' || s.data_final || '&dataInicial=' || s.data_inicial
            || '&origem=carga+di%C3%A1ria&pagina=' || pagina || '&tamanhoPagina=10' AS url,
        http_status,
        NOT bool_or(coalesce(is_last, false)) OVER (PARTITION BY scan_id) AS scan_failed
    FROM requests JOIN scans s USING (scan_id)
    LEFT JOIN answers USING (scan_id, attempt, pagina))""",
)


def scan_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure reason and failing page from each failed scan's latest attempt."""
    failed_scans = _scan_outcomes(spark, folder).filter(col("outcome") == "failed")
    return failed_scans.select(
        "scan_id", "run_id", "failure", "failed_page", "failed_status"
    )


SCAN_FAILURES_SQL = sql.build_query(
    sql.SCANNED_PAGES,
    """
bad_pages AS (
    SELECT * FROM (
        SELECT *, max(attempt) OVER (PARTITION BY scan_id) AS latest,
            min(pagina) FILTER (is_last AND pagina >= 1)
                OVER (PARTITION BY scan_id, attempt) AS last_page
        FROM judged)
    WHERE attempt = latest AND NOT good AND pagina BETWEEN 1 AND coalesce(last_page, pagina)
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY pagina) = 1)""",
    """
SELECT s.scan_id, s.run_id,
    CASE WHEN b.page_id IS NULL THEN 'missing_page' WHEN b.http_status IS NULL THEN 'timeout'
         WHEN b.http_status >= 400 THEN 'http_error' ELSE 'bad_body' END AS failure,
    b.pagina AS failed_page, b.http_status AS failed_status
FROM scans s LEFT JOIN bad_pages b USING (scan_id)
WHERE NOT s.complete""",
)


def api_window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's date window, alert bounds, validity flag and in-window record count."""
    return records_in_windows(setup.runs(spark, folder), setup.pages(spark, folder))


API_WINDOW_SCAN_SQL = sql.build_query(
    sql.SCANNED_PAGES,
    sql.RESOLVED_RUNS,
    """
SELECT run_id, window_start, window_end, alert_from, alert_to, is_valid,
    CASE WHEN is_valid THEN (
        SELECT coalesce(sum(elements), 0)::BIGINT FROM walked
        WHERE modalidade = 1 AND data_inicial >= window_start AND data_final <= window_end)
    END AS records
FROM (
    SELECT *, coalesce(
        regexp_full_match(window_start, '[0-9]{8}') AND regexp_full_match(window_end, '[0-9]{8}')
        AND try_strptime(window_start, '%Y%m%d') <= try_strptime(window_end, '%Y%m%d')
        AND coalesce(categorization_limit, 0) >= 0, false) AS is_valid
    FROM resolved_runs)""",
)


def envelope_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the pages of complete scans into raw records, with their page and scan positions."""
    return delivered_records(setup.pages(spark, folder)).select(
        "page_id",
        "page_position",
        "scan_id",
        "scan_position",
        col("numerocontrole").alias("raw_key"),
        col("objetocompra").alias("raw_text"),
        col("datapublicacao").alias("raw_published"),
        col("orgaoentidade.cnpj").alias("raw_cnpj"),
    )


ENVELOPE_EXPLODE_SQL = sql.build_query(
    sql.ELEMENTS,
    """
SELECT page_id, page_position, scan_id,
    row_number() OVER (
        PARTITION BY scan_id ORDER BY pagina, page_id, page_position) AS scan_position,
    element ->> '$.numeroControle' AS raw_key, element ->> '$.objetoCompra' AS raw_text,
    element ->> '$.dataPublicacao' AS raw_published, element ->> '$.orgaoEntidade.cnpj' AS raw_cnpj
FROM elements""",
)


def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records each request would load, without reading or writing the notice table."""
    report = ingest(setup.create_recorded_transport(spark, folder), Request())
    return report.counts("data_inicial", "data_final", "modalidade")


INGEST_DRY_RUN_SQL = sql.build_query(
    sql.ELEMENTS,
    """
SELECT s.data_inicial, s.data_final, s.modalidade, count(DISTINCT scan_id) AS scans,
    count(DISTINCT scan_id) FILTER (NOT complete) AS failed_scans,
    count(e.page_id) AS raw_records_count, count(e.page_id) AS transformed_records_count
FROM scans s LEFT JOIN elements e USING (scan_id)
GROUP BY ALL""",
)


def normalize_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Rename, clean and cast the 41 fields of every landed record."""
    notices = normalize(setup.read_raw_notices(spark, folder))
    return flatten(notices.drop("run_id", "received_at"))


NORMALIZE_NOTICES_SQL = sql.build_query(
    sql.NORMALIZED, f"SELECT record_id, {sql.ALL_FIELDS} FROM normalized"
)


def normalize_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 28 top-level fields of every landed record without reading struct columns."""
    return normalize_notices(spark, folder).select("record_id", *_TOP_LEVEL_COLUMNS)


NORMALIZE_FLAT_SQL = sql.build_query(
    sql.NORMALIZED, f"SELECT record_id, {', '.join(_TOP_LEVEL_COLUMNS)} FROM normalized"
)


def normalize_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed record's agency, office and legal basis fields; null for a null struct."""
    return normalize_notices(spark, folder).select("record_id", *_NESTED_COLUMNS)


NORMALIZE_NESTED_SQL = sql.build_query(
    sql.NORMALIZED, f"SELECT record_id, {', '.join(_NESTED_COLUMNS)} FROM normalized"
)


def cleaned_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 text fields of every landed record, trimmed, with empty strings as null."""
    return normalize_notices(spark, folder).select("record_id", *_TEXT_COLUMNS)


CLEANED_TEXTS_SQL = sql.build_query(
    sql.NORMALIZED, f"SELECT record_id, {', '.join(_TEXT_COLUMNS)} FROM normalized"
)
