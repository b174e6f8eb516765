"""Queries that report on label quality and the labelling backlog."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans import labels
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending notices whose model calls all failed, flagging those blocking the next batch."""
    return labels.stuck_notices(
        setup.stored(spark, data_dir), setup.calls(spark, data_dir)
    )


CLASSIFY_ERRORS_SQL = sql.build_query(
    sql.CALLS,
    f"""
SELECT n.numero_controle, backlog_rank, count(*) AS failed_calls,
    arg_max_null(error_message, call_id) AS last_error, backlog_rank <= 50 AS blocks_batch
FROM (SELECT numero_controle,
          row_number() OVER (ORDER BY numero_controle NULLS FIRST) AS backlog_rank
      FROM stored_notices WHERE {sql.IS_PENDING}) n
JOIN calls c ON {sql.keys_equal("n", "c")}
GROUP BY n.numero_controle, backlog_rank HAVING count(reply) = 0""",
)


def model_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed model calls, affected notices and recovered notices by error message."""
    return labels.failure_causes(setup.calls(spark, data_dir))


MODEL_FAILURE_CAUSES_SQL = sql.build_query(
    sql.CALLS,
    """
SELECT error_message, sum(failures)::BIGINT AS failed_calls, count(*) AS notices,
    count(*) FILTER (last_success > last_failure) AS recovered
FROM (SELECT numero_controle, error_message, count(*) AS failures, max(call_id) AS last_failure
      FROM calls WHERE reply IS NULL AND numero_controle IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT numero_controle, max(call_id) AS last_success FROM calls
           WHERE reply IS NOT NULL GROUP BY ALL) USING (numero_controle)
GROUP BY ALL""",
)


def urgent_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open pending notices that would expire before a daily batch processes them."""
    return labels.find_expiring_backlog(setup.stored(spark, data_dir), setup.AS_OF)


URGENT_BACKLOG_SQL = f"""
SELECT numero_controle, data_encerramento_proposta,
    ({sql.day("data_encerramento_proposta")} - DATE '2026-04-06')::INTEGER AS days_left,
    (row_number() OVER (
        ORDER BY numero_controle NULLS FIRST, data_encerramento_proposta NULLS FIRST) - 1) // 50
        AS days_to_wait
FROM stored_notices WHERE {sql.IS_PENDING}
QUALIFY {sql.IS_OPEN} AND days_to_wait > days_left"""


def label_reuse_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a label for each pending notice from notices with the same normalized text."""
    notices = setup.stored(spark, data_dir)
    return labels.labels_from_same_text(notices, setup.segments(spark, data_dir))


LABEL_REUSE_BY_TEXT_SQL = sql.build_query(
    f"""
texts AS (SELECT *, {sql.NORMALIZED_TEXT} AS plain FROM stored_notices),
votes AS (
    SELECT plain, segmento, count(*) AS agreeing, sum(count(*)) OVER (PARTITION BY plain) AS donors
    FROM texts JOIN segment_taxonomy ON segmento = segmento_mei
    GROUP BY plain, segmento, ordem
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, ordem) = 1)""",
    f"""
SELECT numero_controle, segmento AS segmento_mei, coalesce(donors, 0)::BIGINT AS donors,
    coalesce(agreeing, 0) AS agreeing_donors
FROM (FROM texts WHERE {sql.IS_PENDING}) LEFT JOIN votes USING (plain)""",
)


def stale_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labelled notices whose text would change if the raw records were merged."""
    return labels.find_stale_labels(
        setup.stored(spark, data_dir), setup.records(spark, data_dir)
    )


STALE_LABELS_SQL = sql.build_query(
    sql.LATEST_RECORDS,
    f"""
SELECT s.numero_controle, segmento_mei, s.objeto_compra AS old_text, w.objeto_compra AS new_text,
    record_id, w.objeto_compra IS NOT NULL AS can_relabel
FROM stored_notices s JOIN winners w ON {sql.keys_equal("s", "w")}
WHERE segmento_mei IS NOT NULL AND s.objeto_compra IS DISTINCT FROM w.objeto_compra""",
)


def reply_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of first and last labels for notices with multiple replies."""
    return labels.label_confusion_matrix(
        setup.calls(spark, data_dir), setup.segments(spark, data_dir)
    )


REPLY_DISAGREEMENT_SQL = sql.build_query(
    sql.CALLS,
    f"""
pairs AS (
    SELECT arg_min(label, call_id) AS first_label, arg_max(label, call_id) AS last_label
    FROM (SELECT *, {sql.parse_label("reply")} AS label FROM calls
          WHERE reply IS NOT NULL AND numero_controle IS NOT NULL)
    GROUP BY numero_controle HAVING count(*) > 1)""",
    """
SELECT first_label, last_label, count(*) AS notices,
    count(*) / sum(count(*)) OVER (PARTITION BY first_label) AS share
FROM pairs GROUP BY first_label, last_label""",
)


def label_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the labelling backlog by publication month."""
    return labels.backlog_by_month(setup.stored(spark, data_dir), setup.AS_OF)


LABEL_BACKLOG_SQL = f"""
SELECT {sql.month("data_publicacao")} AS publication_month, count(*) AS notices,
    count(segmento_mei) AS labelled, count(*) FILTER ({sql.IS_PENDING}) AS pending,
    notices - labelled - pending AS no_text,
    count(*) FILTER ({sql.IS_PENDING} AND {sql.IS_OPEN}) AS pending_open,
    (pending + 49) // 50 AS runs_needed
FROM stored_notices GROUP BY 1"""


def label_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified random sample of 100 notices per segment for manual label review."""
    return labels.sample_per_segment(setup.stored(spark, data_dir), size=100, seed=1)
