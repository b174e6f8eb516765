"""Reusable SQL expressions and common table expressions (CTEs) for building queries."""

from tenderlake.functions.text import WHITE_SPACE
from tenderlake.schema import FIELDS, Field, FieldKind

NOW = "'2026-04-06T12:00:00'"
WEEK_AHEAD = "'2026-04-13T12:00:00'"
SPACES = f"concat({', '.join(f'chr({ord(char)})' for char in WHITE_SPACE)})"
ALL_FIELDS = ", ".join(field.flat_name for field in FIELDS)

CLOSES_SOON = f"data_encerramento_proposta BETWEEN {NOW} AND {WEEK_AHEAD}"
IS_PENDING = "segmento_mei IS NULL AND objeto_compra IS NOT NULL"
NORMALIZED_TEXT = (
    f"lower(regexp_replace(objeto_compra, '[' || {SPACES} || ']+', ' ', 'g'))"
)


def build_query(*parts: str | tuple) -> str:
    """Build a query from CTEs and a final SELECT, dropping duplicate CTEs."""

    def flatten(part: str | tuple) -> list[str]:
        return (
            [part]
            if isinstance(part, str)
            else [sql for item in part for sql in flatten(item)]
        )

    *ctes, select = dict.fromkeys(sql.strip() for sql in flatten(parts))
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def day(date_str: str) -> str:
    """Parse a date string as a DATE, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_matches({date_str}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {date_str} >= '0001' THEN try_cast(left({date_str}, 10) AS DATE) END"
    )


def month(date_str: str) -> str:
    """Extract the year and month from a date string, or 'unknown' if it is invalid."""
    return f"coalesce(strftime({day(date_str)}, '%Y-%m'), 'unknown')"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 to match the stored date strings."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S')"


def words(text: str, pattern: str) -> str:
    """Extract all regex matches after lowercasing the text and stripping accents."""
    return f"regexp_extract_all(strip_accents(lower({text})), '{pattern}')"


def format_currency(amount: str) -> str:
    """Format an amount for reports, treating null as zero."""
    return f"format('{{:,.2f}}', coalesce({amount}, 0))"


def keys_equal(left: str, right: str) -> str:
    """Build a null-safe equality condition on the notice key."""
    return f"{left}.numero_controle IS NOT DISTINCT FROM {right}.numero_controle"


def fields_equal(left: str, right: str) -> str:
    """Build a null-safe equality condition on all 41 fields of two flattened notices."""
    return " AND ".join(
        f"{left}.{field.flat_name} IS NOT DISTINCT FROM {right}.{field.flat_name}"
        for field in FIELDS
    )


def parse_label(reply: str) -> str:
    """Map a non-null model reply to its highest-priority matching segment, or 'Outros'."""
    return f"""CASE WHEN {reply} IS NOT NULL THEN coalesce(
        (SELECT arg_min(segmento, ordem) FROM segment_taxonomy
         WHERE contains(lower({reply}), lower(segmento))), 'Outros') END"""


def convert_field(field: Field, raw: str) -> str:
    """Convert a field's raw string to its stored value."""
    trimmed = f"trim({raw}, {SPACES})"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return {
        FieldKind.TEXT: f"nullif({trimmed}, '')",
        FieldKind.DATE_TEXT: raw,
        FieldKind.INTEGER: f"""CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+')
            THEN try_cast({trimmed} AS BIGINT) END""",
        FieldKind.AMOUNT: f"""CASE WHEN regexp_full_match({trimmed}, '{decimal_pattern}')
            AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END""",
        FieldKind.FLAG: f"CASE lower({trimmed}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    }[field.kind]


IS_OPEN = f"{day('data_encerramento_proposta')} IS NOT NULL AND data_encerramento_proposta >= {NOW}"

DISPLAY_LINE = f"""
'    [' || coalesce(unidade_orgao.uf_sigla, '??') || '] '
    || coalesce(nullif(left(objeto_compra, 65), ''), 'N/A') || '  |  R$ '
    || {format_currency("valor_total_estimado")} AS display_line"""

_FLATTENED_COLUMNS = ", ".join(f"{field.path} AS {field.flat_name}" for field in FIELDS)
_COLUMNS_FROM_RAW = ", ".join(
    f"{convert_field(f, f'r.{f.raw_path}')} AS {f.flat_name}" for f in FIELDS
)
_JSON_PATHS = ", ".join(f"'$.{field.json_path}'" for field in FIELDS)
_COLUMNS_FROM_JSON = ", ".join(
    f"{convert_field(field, f'leaves[{index}]')} AS {field.flat_name}"
    for index, field in enumerate(FIELDS, 1)
)

STORED = f"stored AS (SELECT store_id, {_FLATTENED_COLUMNS}, segmento_mei FROM stored_notices)"

DEDUPLICATED = (
    STORED,
    """
repaired AS (
    SELECT * FROM stored QUALIFY store_id = max(store_id) OVER (PARTITION BY numero_controle))""",
)

NORMALIZED = f"""
normalized AS (SELECT record_id, run_id, received_at, {_COLUMNS_FROM_RAW} FROM raw_notices r)"""

RECORDS = (NORMALIZED, "records AS (SELECT DISTINCT ON (record_id) * FROM normalized)")

LATEST_RECORDS = (
    RECORDS,
    """
winners AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY numero_controle ORDER BY record_id DESC) = 1)""",
)

CALLS = "calls AS (SELECT DISTINCT * FROM model_replies)"

VALIDATED_PAGES = """
judged AS (
    SELECT *,
        coalesce(http_status < 400 AND json_type(page) = 'OBJECT'
            AND coalesce(json_type(page, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
            AND coalesce(json_type(page, '$.paginasRestantes'), 'BIGINT') IN ('BIGINT', 'UBIGINT'),
            false) AS good,
        good AND coalesce(page ->> '$.paginasRestantes', '0') = '0' AS is_last,
        CASE WHEN good THEN coalesce(json_array_length(page, '$.data'), 0) ELSE 0 END AS elements
    FROM (
        SELECT *, CASE WHEN coalesce(body, '') = '' THEN '{}'
                       WHEN json_valid(body) THEN body END AS page
        FROM api_pages))"""

SCANNED_PAGES = (
    VALIDATED_PAGES,
    """
complete_attempts AS (
    SELECT e.scan_id, e.attempt, e.last_page
    FROM (SELECT scan_id, attempt, min(pagina) AS last_page FROM judged
          WHERE is_last AND pagina >= 1 GROUP BY ALL) e
    JOIN judged p ON p.scan_id = e.scan_id AND p.attempt = e.attempt
        AND p.pagina BETWEEN 1 AND e.last_page
    GROUP BY ALL
    HAVING bool_and(p.good) AND count(DISTINCT p.pagina) = e.last_page),
used AS (
    SELECT scan_id, min(attempt) AS attempt, arg_min(last_page, attempt) AS last_page
    FROM complete_attempts GROUP BY scan_id),
walked AS (
    SELECT p.* FROM judged p JOIN used u USING (scan_id, attempt)
    WHERE p.pagina BETWEEN 1 AND u.last_page),
scans AS (
    SELECT scan_id, run_id, data_inicial, data_final, modalidade, fetched_at,
        scan_id IN (SELECT scan_id FROM used) AS complete
    FROM api_pages QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY page_id) = 1)""",
)

ELEMENTS = (
    SCANNED_PAGES,
    """
elements AS (
    SELECT run_id, scan_id, page_id, pagina, data_inicial, data_final, modalidade,
        unnest(json_extract(page, '$.data[*]')) AS element,
        unnest(range(1, elements::BIGINT + 1))::INTEGER AS page_position
    FROM walked)""",
)

DELIVERED = (
    ELEMENTS,
    f"""
delivered AS (
    SELECT run_id, page_id, page_position, data_inicial, data_final, modalidade, {_COLUMNS_FROM_JSON}
    FROM (SELECT *, json_extract_string(element, [{_JSON_PATHS}]) AS leaves FROM elements))""",
)

RESOLVED_RUNS = f"""
resolved_runs AS (
    SELECT run_id, categorization_limit,
        coalesce(data_inicial, strftime(as_of - INTERVAL 1 DAY, '%Y%m%d')) AS window_start,
        coalesce(data_final, strftime(as_of, '%Y%m%d')) AS window_end,
        {format_iso_timestamp("as_of")} AS alert_from,
        {format_iso_timestamp("as_of + to_days(coalesce(dias_alerta, 7))")} AS alert_to
    FROM flow_runs)"""


def in_window(start: str, end: str) -> str:
    """Build a filter for pages requested for procurement method 1 within a date window."""
    return f"modalidade = 1 AND data_inicial >= '{start}' AND data_final <= '{end}'"


def latest_page_records(condition: str = "true") -> tuple:
    """Build the CTEs for `winners`: each key's latest `delivered` record matching `condition`."""
    return (
        DELIVERED,
        f"""
winners AS (
    SELECT *, page_id AS record_id FROM delivered WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle
        ORDER BY run_id DESC, page_id DESC, page_position DESC) = 1)""",
    )


def merge_into(target: str) -> str:
    """Build the `merged` CTE: the flattened notices in `target` after upserting `winners`."""
    return f"""
merged AS (
    SELECT {", ".join(f"w.{field.flat_name}" for field in FIELDS)}, s.segmento_mei, w.record_id,
        CASE WHEN s.store_id IS NULL THEN 'inserted'
             WHEN {fields_equal("w", "s")} THEN 'unchanged' ELSE 'updated' END AS merge_action,
        s.store_id
    FROM winners w LEFT JOIN {target} s ON {keys_equal("w", "s")}
    UNION ALL
    SELECT {ALL_FIELDS}, segmento_mei, NULL, 'untouched', store_id
    FROM {target} s ANTI JOIN winners w ON {keys_equal("w", "s")})"""


MERGED = (DEDUPLICATED, merge_into("repaired"))


def first_replies(table: str) -> str:
    """Build the `answers` CTE: the first 50 pending notices, each with its first logged call."""
    return f"""
answers AS (
    SELECT n.store_id, n.numero_controle, c.reply, c.error_message,
        {parse_label("c.reply")} AS segmento_mei
    FROM (SELECT * FROM {table} WHERE {IS_PENDING}
          ORDER BY numero_controle NULLS FIRST, objeto_compra LIMIT 50) n
    LEFT JOIN (SELECT * FROM model_replies
               QUALIFY row_number() OVER (PARTITION BY numero_controle ORDER BY call_id) = 1) c
        ON {keys_equal("n", "c")})"""


FIRST_SUCCESSES = f"""
first_successes AS (
    SELECT numero_controle, call_id, {parse_label("reply")} AS label
    FROM (SELECT * FROM model_replies WHERE reply IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY numero_controle ORDER BY call_id) = 1))"""


def daily_diff_ctes(table: str) -> str:
    """Build the daily diff CTEs: `today`, `yesterday`, `arrived`, `departed` and `day_totals`."""
    return f"""
today AS (
    SELECT DISTINCT numero_controle FROM {table}
    WHERE numero_controle <> '' AND starts_with(data_publicacao, '2026-04-06')),
yesterday AS (
    SELECT DISTINCT numero_controle FROM {table}
    WHERE numero_controle <> '' AND starts_with(data_publicacao, '2026-04-05')),
arrived AS (SELECT * FROM today EXCEPT SELECT * FROM yesterday),
departed AS (SELECT * FROM yesterday EXCEPT SELECT * FROM today),
day_totals AS (
    SELECT (SELECT count(*) FROM yesterday) AS total_ontem,
        (SELECT count(*) FROM today) AS total_hoje,
        (SELECT count(*) FROM arrived) AS novas_oportunidades,
        (SELECT count(*) FROM departed) AS encerradas)"""
