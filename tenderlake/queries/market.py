"""Market analysis queries for suppliers: opportunities, buyers and prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans import estimates, market
from tenderlake.plans.families import find_families
from tenderlake.plans.timeline import open_timeline
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.sources.workspace import make_temp_path

TIMELINE_FROM = date(2025, 10, 1)
SAVED_SEARCHES = ("manutenção", "transporte escolar", "água", "curso informática")

_OPEN_SQL = f"""
open_notices AS (
    SELECT *, unidade_orgao.uf_sigla, orgao_entidade.cnpj
    FROM stored_notices WHERE {sql.IS_OPEN})"""


def opportunity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open opportunities by segment and state, with subtotals and a grand total."""
    return market.open_totals(setup.stored(spark, data_dir), setup.AS_OF)


def _grain_sql(grain: str, segment_expr: str, state_expr: str) -> str:
    return f"""
SELECT '{grain}' AS grain, {segment_expr} AS segmento_mei, {state_expr} AS uf_sigla, count(*) AS notices,
    count(*) FILTER (data_encerramento_proposta <= {sql.WEEK_AHEAD}) AS closing_soon,
    count(DISTINCT cnpj) AS agencies, coalesce(sum(valor_total_estimado), 0) AS estimated_total
FROM open_notices GROUP BY 1, 2, 3"""


OPPORTUNITY_ROLLUP_SQL = sql.build_query(
    _OPEN_SQL,
    " UNION ALL".join(
        [
            _grain_sql("segment_state", "segmento_mei", "uf_sigla"),
            _grain_sql("segment", "segmento_mei", "NULL"),
            _grain_sql("state", "NULL", "uf_sigla"),
            _grain_sql("all", "NULL", "NULL"),
        ]
    ),
)


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 open opportunities by estimated value for each segment and state."""
    return market.top_notices_by_estimate(setup.stored(spark, data_dir), setup.AS_OF)


TOP_OPPORTUNITIES_SQL = sql.build_query(
    _OPEN_SQL,
    """
SELECT segmento_mei, uf_sigla,
    (row_number() OVER (PARTITION BY segmento_mei, uf_sigla ORDER BY valor_total_estimado DESC,
        data_encerramento_proposta, numero_controle NULLS FIRST))::INTEGER AS value_rank,
    numero_controle, objeto_compra, valor_total_estimado, data_encerramento_proposta
FROM open_notices
WHERE segmento_mei IS NOT NULL AND uf_sigla IS NOT NULL AND valor_total_estimado > 0
QUALIFY value_rank <= 10""",
)


def open_notice_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open notices that match the saved searches."""
    return market.search_open(
        setup.stored(spark, data_dir), SAVED_SEARCHES, setup.AS_OF
    )


OPEN_NOTICE_SEARCH_SQL = sql.build_query(
    _OPEN_SQL,
    f"""
searches AS (
    SELECT search_text, {sql.words("search_text", "[a-z0-9]+")} AS wanted
    FROM unnest({list(SAVED_SEARCHES)}) AS t(search_text))""",
    f"""
SELECT search_text, numero_controle,
    len([word FOR word IN found IF list_contains(wanted, word)])::INTEGER AS hits,
    data_encerramento_proposta
FROM (SELECT *, {sql.words("objeto_compra", "[a-z0-9]+")} AS found FROM open_notices)
JOIN searches ON list_has_all(found, wanted)""",
)


def agency_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per buying agency: current name, offices, states, volume and rank."""
    return market.agency_profiles(setup.records(spark, data_dir))


AGENCY_DIRECTORY_SQL = sql.build_query(
    sql.LATEST_RECORDS,
    """
SELECT orgao_entidade_cnpj AS cnpj, arg_max(orgao_entidade_razao_social, record_id) AS razao_social,
    count(DISTINCT orgao_entidade_razao_social) AS name_variants,
    count(DISTINCT unidade_orgao_codigo_unidade) AS offices,
    count(DISTINCT unidade_orgao_uf_sigla) AS states, count(*) AS notices,
    count(*) FILTER (situacao_compra_id IN (2, 3)) AS cancelled,
    coalesce(sum(valor_total_estimado), 0) AS estimated_total,
    rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM winners WHERE numero_controle IS NOT NULL AND orgao_entidade_cnpj IS NOT NULL
GROUP BY orgao_entidade_cnpj""",
)


def relaunched_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled notices that the same agency republished under a new key."""
    return market.find_republished_notices(setup.stored(spark, data_dir))


RELAUNCHED_NOTICES_SQL = sql.build_query(
    f"""
purchases AS (
    SELECT *, orgao_entidade.cnpj, {sql.day("data_publicacao")} AS published,
        {sql.NORMALIZED_TEXT} AS plain
    FROM stored_notices WHERE numero_controle IS NOT NULL)""",
    """
SELECT c.numero_controle, r.numero_controle AS relaunched_as,
    (r.published - c.published)::INTEGER AS days_later, r.data_encerramento_proposta AS new_deadline
FROM purchases c JOIN purchases r USING (cnpj, plain)
WHERE c.situacao_compra_id IN (2, 3) AND r.situacao_compra_id = 1 AND r.published > c.published
QUALIFY row_number() OVER (
    PARTITION BY c.store_id ORDER BY r.published DESC, r.numero_controle DESC) = 1""",
)


def bidding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from publication to bid deadline by procurement method."""
    return market.time_to_bid(setup.stored(spark, data_dir))


BIDDING_TIME_SQL = f"""
SELECT modalidade_id, count(*) AS notices, count(*) FILTER (span < 7) AS short_notice,
    median(span) AS median_days
FROM (SELECT *, {sql.day("data_encerramento_proposta")} - {sql.day("data_publicacao")} AS span
      FROM stored_notices)
WHERE span >= 0 GROUP BY ALL"""


def award_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare awarded and estimated values by segment and procurement method."""
    return market.savings(setup.stored(spark, data_dir))


AWARD_SAVINGS_SQL = """
SELECT segmento_mei, modalidade_id, count(*) AS awards,
    count(*) FILTER (valor_total_homologado > valor_total_estimado) AS above_estimate,
    sum(valor_total_estimado) AS estimated_total, sum(valor_total_homologado) AS awarded_total,
    median(valor_total_homologado / valor_total_estimado) AS median_ratio
FROM stored_notices WHERE valor_total_estimado > 0 AND valor_total_homologado > 0
GROUP BY ALL"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find estimates more than 100x above or below their peer median, likely data entry errors."""
    return market.find_estimate_outliers(setup.stored(spark, data_dir), factor=100)


AMOUNT_OUTLIERS_SQL = """
SELECT numero_controle, segmento_mei, modalidade_id, valor_total_estimado,
    median(valor_total_estimado) OVER (PARTITION BY segmento_mei, modalidade_id) AS peer_median,
    valor_total_estimado / peer_median AS ratio
FROM stored_notices WHERE valor_total_estimado > 0
QUALIFY ratio > 100 OR ratio < 0.01"""


def process_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group notices into purchases (connected components) by shared process numbers and links."""
    return find_families(setup.stored(spark, data_dir))


PROCESS_FAMILIES_SQL = sql.build_query(
    """
mentions AS (
    SELECT store_id, orgao_entidade.cnpj, 'number ' || processo AS link FROM stored_notices
    UNION ALL
    SELECT store_id, orgao_entidade.cnpj, 'link ' || link_processo_eletronico FROM stored_notices),
spokes AS (
    SELECT store_id, min(store_id) OVER (PARTITION BY cnpj, link) AS hub FROM mentions
    WHERE cnpj IS NOT NULL AND link IS NOT NULL),
links AS (SELECT store_id AS a, hub AS b FROM spokes UNION SELECT hub, store_id FROM spokes),
reached(store_id, origin) AS (
    SELECT store_id, store_id FROM stored_notices
    UNION
    SELECT b, origin FROM reached JOIN links ON a = store_id WHERE origin < b)""",
    """
SELECT store_id, numero_controle, family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM stored_notices
JOIN (SELECT store_id, min(origin) AS family_id FROM reached GROUP BY ALL) USING (store_id)""",
)


def approx_distinct_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct notices and agencies by day, month and overall."""
    path = make_temp_path(spark, "sketches")
    sketches = estimates.write_daily_sketches(setup.records(spark, data_dir), path)
    return estimates.distinct_counts(sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of purchase amounts by segment and state."""
    return estimates.amount_quantiles(setup.stored(spark, data_dir))


def approx_heavy_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter agencies that account for at least 0.5% of all raw records."""
    return estimates.heavy_hitter_agencies(setup.records(spark, data_dir))


def open_notice_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and open notices, and agencies with open notices, by day and segment."""
    return open_timeline(
        setup.stored(spark, data_dir), TIMELINE_FROM, setup.AS_OF.date()
    )


OPEN_NOTICE_TIMELINE_SQL = f"""
SELECT calendar_day, segmento_mei, count(*) FILTER (opens = calendar_day) AS opened,
    count(*) FILTER (closes = calendar_day) AS closed,
    count(*) FILTER (calendar_day BETWEEN opens AND closes) AS open_notices,
    count(DISTINCT cnpj) FILTER (calendar_day BETWEEN opens AND closes) AS open_agencies
FROM (
    SELECT segmento_mei, orgao_entidade.cnpj, {sql.day("data_publicacao")} AS opens,
        {sql.day("data_encerramento_proposta")} AS closes,
        unnest(generate_series(DATE '2025-10-01', DATE '2026-04-06', INTERVAL 1 DAY))::DATE
            AS calendar_day
    FROM stored_notices)
WHERE opens <= closes GROUP BY ALL"""
