"""Queries that assign business segments using the language model and persist the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tenderlake.arguments import DEFAULT_LABEL_LIMIT
from tenderlake.functions.segments import (
    GUIDED_TEMPLATE,
    SHORT_TEMPLATE,
    build_prompt,
    split_prompt_template,
)
from tenderlake.models.function import FunctionModel
from tenderlake.models.labeller import Labeller
from tenderlake.operators.joins import join_null_safe
from tenderlake.plans.categorize import (
    categorize,
    categorize_runs,
    classify,
    pending_notices,
    work_off_backlog,
    write_back_replies,
)
from tenderlake.plans.labels import resolved_calls
from tenderlake.plans.ledger import FailureLedger, LabellingRun
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import KEY, LABEL, TEXT
from tenderlake.sources.workspace import make_temp_path

ECHO_MAX_LENGTH = 1000

_PENDING_SQL = (
    f"SELECT numero_controle, objeto_compra FROM stored_notices WHERE {sql.IS_PENDING}"
)


def pending_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all notices that have text but no label."""
    return pending_notices(setup.stored(spark, data_dir))


PENDING_FILTER_SQL = _PENDING_SQL


def pending_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch of pending notices for the next labelling run."""
    return pending_notices(setup.stored(spark, data_dir), DEFAULT_LABEL_LIMIT)


PENDING_BATCH_SQL = (
    f"{_PENDING_SQL} ORDER BY numero_controle NULLS FIRST, objeto_compra LIMIT 50"
)


def _build_prompts(spark: SparkSession, data_dir: str, template: str) -> DataFrame:
    prompt = build_prompt(col(TEXT), template, setup.segments(spark, data_dir))
    return pending_filter(spark, data_dir).select(KEY, prompt.alias("prompt"))


def _prompts_sql(first_line: str) -> str:
    return f"""
SELECT numero_controle, concat_ws(chr(10), $${first_line}$$,
    (SELECT string_agg('- ' || segmento, chr(10) ORDER BY ordem) FROM segment_taxonomy),
    'Objeto: ' || objeto_compra, 'Segmento:') AS prompt
FROM ({_PENDING_SQL})"""


def pending_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the short prompt for each pending notice, ready for batch inference."""
    return _build_prompts(spark, data_dir, SHORT_TEMPLATE)


PENDING_PROMPTS_SQL = _prompts_sql("Escolha um segmento:")


def guided_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt with instructions (the labeller's default) for each pending notice."""
    return _build_prompts(spark, data_dir, GUIDED_TEMPLATE)


GUIDED_PROMPTS_SQL = _prompts_sql(GUIDED_TEMPLATE.partition("\n")[0])


def resolve_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged model reply into a label."""
    return resolved_calls(setup.calls(spark, data_dir), setup.segments(spark, data_dir))


RESOLVE_LABEL_SQL = sql.build_query(
    sql.CALLS,
    f"""
SELECT call_id, numero_controle, {sql.parse_label("reply")} AS segmento_mei,
    (SELECT count(*)::INTEGER FROM segment_taxonomy
     WHERE contains(lower(reply), lower(segmento))) AS labels_matched
FROM calls WHERE reply IS NOT NULL""",
)


def _echo_labeller(segments: tuple[str, ...]) -> Labeller:
    """Create an offline stub labeller that echoes the notice text and fails if it is too long."""
    prefix, suffix = split_prompt_template(SHORT_TEMPLATE, segments)

    def echo(prompt: str) -> str:
        text = prompt.removeprefix(prefix).removesuffix(suffix)
        if len(text) > ECHO_MAX_LENGTH:
            raise ValueError("too long")
        return text

    return Labeller(
        FunctionModel(echo, calls_per_second=None), segments, SHORT_TEMPLATE
    )


def classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all pending notices with a stub model, capturing errors per row."""
    labeller = _echo_labeller(setup.segments(spark, data_dir))
    result = classify(
        setup.stored(spark, data_dir), labeller, make_temp_path(spark, "job")
    )
    return result.answers.select(KEY, LABEL, "error_message")


CLASSIFY_ROWS_SQL = f"""
SELECT numero_controle, {sql.parse_label("reply")} AS segmento_mei,
    CASE WHEN reply IS NULL THEN 'too long' END AS error_message
FROM (SELECT *, CASE WHEN length(objeto_compra) <= 1000 THEN objeto_compra END AS reply
      FROM ({_PENDING_SQL}))"""


def classification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and failures after one model call per pending notice."""
    labeller = setup.create_recorded_labeller(spark, data_dir)
    return classify(
        setup.stored(spark, data_dir), labeller, make_temp_path(spark, "job")
    ).summary


CLASSIFICATION_COUNTS_SQL = f"""
SELECT count(*) AS total_processados, count(reply) AS categorizados,
    count(*) - count(reply) AS erros
FROM ({_PENDING_SQL}) n
LEFT JOIN (SELECT numero_controle, arg_min_null(reply, call_id) AS reply FROM model_replies
           GROUP BY ALL) c ON {sql.keys_equal("n", "c")}"""


def categorize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and persist one batch, and return each notice's outcome."""
    table, output = setup.create_seeded_table(spark, data_dir)
    result = categorize(table, setup.create_recorded_labeller(spark, data_dir), output)
    return result.answers.select(KEY, "outcome", LABEL, "error_message")


CATEGORIZE_JOB_SQL = sql.build_query(
    sql.first_replies("stored_notices"),
    """
SELECT numero_controle, if(reply IS NULL, 'error', 'labelled') AS outcome, segmento_mei,
    CASE WHEN reply IS NULL THEN coalesce(error_message, 'no reply') END AS error_message
FROM answers""",
)


def categorize_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire backlog with retries and return each pending notice's outcome."""
    table, output = setup.create_seeded_table(spark, data_dir)
    result = work_off_backlog(
        table, setup.create_recorded_labeller(spark, data_dir), output
    )
    return result.answers.select(KEY, "outcome", "calls_made", LABEL)


CATEGORIZE_BACKLOG_SQL = sql.build_query(
    sql.CALLS,
    sql.FIRST_SUCCESSES,
    f"""
SELECT n.numero_controle, if(s.label IS NULL, 'set_aside', 'labelled') AS outcome,
    (SELECT count(*) FROM calls c
     WHERE {sql.keys_equal("c", "n")} AND c.call_id <= coalesce(s.call_id, c.call_id)) AS calls_made,
    s.label AS segmento_mei
FROM ({_PENDING_SQL}) n LEFT JOIN first_successes s ON {sql.keys_equal("n", "s")}""",
)


def failure_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs with a failure ledger; return each pending notice's label and retry state."""
    table, output = setup.create_deduplicated_table(spark, data_dir)
    pending_df = pending_notices(table.read())
    ledger = FailureLedger(spark, f"{output}/ledger")
    runs = LabellingRun.of_each(setup.runs(spark, data_dir))
    categorize_runs(
        table, setup.create_recorded_labeller(spark, data_dir), ledger, runs, output
    )
    labels = join_null_safe(
        table.read().select(KEY, LABEL), pending_df, [KEY], "left_semi"
    )
    last_run = col("last_run").cast("bigint").alias("last_run_id")
    return join_null_safe(labels, ledger.read(), [KEY], "left").select(
        KEY,
        LABEL,
        zeroifnull("failures").alias("failures"),
        "last_error",
        "retry_at",
        last_run,
    )


FAILURE_LEDGER_SQL = sql.build_query(
    sql.DEDUPLICATED,
    sql.CALLS,
    f"""
numbered_calls AS MATERIALIZED (
    SELECT numero_controle, {sql.parse_label("reply")} AS label, error_message,
        row_number() OVER (PARTITION BY numero_controle ORDER BY call_id) - 1 AS failures
    FROM calls),
steps AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_id) - 1 AS step, run_id, as_of,
        coalesce(categorization_limit, 50) AS most
    FROM flow_runs),
standings(step, numero_controle, segmento_mei, failures, last_error, retry_at, last_run_id) AS (
    SELECT 0::BIGINT, numero_controle, NULL::VARCHAR, 0::BIGINT, NULL::VARCHAR, NULL::TIMESTAMP,
        NULL::BIGINT
    FROM repaired WHERE {sql.IS_PENDING}
    UNION ALL
    SELECT step + 1, n.numero_controle, if(taken, label, segmento_mei),
        n.failures + (taken AND label IS NULL)::INT,
        if(taken AND label IS NULL, coalesce(error_message, 'no reply'), last_error),
        CASE WHEN NOT taken THEN retry_at
             WHEN label IS NULL THEN as_of + to_days((2 << n.failures)::INT) END,
        if(taken, run_id, last_run_id)
    FROM (
        SELECT *, segmento_mei IS NULL AND coalesce(retry_at <= as_of, true) AS due,
            due AND (most = 0 OR most >= row_number() OVER (
                PARTITION BY due ORDER BY failures, numero_controle NULLS FIRST)) AS taken
        FROM standings JOIN steps USING (step)) n
    LEFT JOIN numbered_calls c ON {sql.keys_equal("n", "c")} AND n.failures = c.failures)""",
    "SELECT * EXCLUDE step FROM standings WHERE step = (SELECT count(*) FROM steps)",
)


def label_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged replies to the table and return each notice's previous and current label."""
    table, _ = setup.create_seeded_table(spark, data_dir)
    updated_df = write_back_replies(
        table, setup.calls(spark, data_dir), setup.segments(spark, data_dir)
    )
    return updated_df.select(KEY, TEXT, "previous_label", LABEL)


LABEL_WRITEBACK_SQL = f"""
SELECT n.numero_controle, objeto_compra, n.segmento_mei AS previous_label,
    coalesce({sql.parse_label("c.reply")}, n.segmento_mei) AS segmento_mei
FROM stored_notices n
LEFT JOIN (SELECT numero_controle, arg_max(reply, call_id) AS reply FROM model_replies
           GROUP BY ALL) c ON {sql.keys_equal("n", "c")}"""
