"""Queries that track changes to notices across deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.keys import latest_per_key
from tenderlake.plans import history
from tenderlake.plans.runs import overlap_between_runs
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.schema import DEADLINE, ESTIMATE, FIELDS, KEY, STATUS, TEXT
from tenderlake.sources.workspace import make_temp_path

_BY_ARRIVAL_SQL = "WINDOW arrival AS (PARTITION BY numero_controle ORDER BY record_id)"


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and field-level updates that merging the raw records would produce."""
    target = latest_per_key(setup.stored(spark, data_dir), arrival=["store_id"])
    return history.change_feed(target, setup.read_raw_notices(spark, data_dir))


def _field_list_sql(condition: str) -> str:
    names = sorted(field.flat_name for field in FIELDS)
    cases = ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END" for name in names
    )
    return f"if(s.store_id IS NULL, '', concat_ws(',', {cases}))"


MERGE_CHANGE_FEED_SQL = sql.build_query(
    sql.LATEST_RECORDS,
    sql.DEDUPLICATED,
    f"""
SELECT w.numero_controle, if(s.store_id IS NULL, 'inserted', 'updated') AS merge_action, record_id,
    {_field_list_sql("w.{0} IS DISTINCT FROM s.{0}")} AS changed_fields,
    {_field_list_sql("w.{0} IS NULL AND s.{0} IS NOT NULL")} AS erased_fields
FROM winners w LEFT JOIN repaired s ON {sql.keys_equal("w", "s")}
WHERE s.store_id IS NULL OR changed_fields <> ''""",
)


def notice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history and return each notice version with its validity period."""
    raw_df = setup.read_raw_notices(spark, data_dir)
    versions = history.write_history(raw_df, make_temp_path(spark, "history"))
    version_cols = ["version_no", "record_id", "valid_from", "valid_to", "deliveries"]
    return versions.select(KEY, *version_cols, TEXT, ESTIMATE, STATUS, DEADLINE)


NOTICE_VERSION_HISTORY_SQL = sql.build_query(
    sql.RECORDS,
    f"""
marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER arrival AS starts
    FROM (SELECT *, struct_pack({sql.ALL_FIELDS}) AS content FROM records)
    WHERE numero_controle IS NOT NULL {_BY_ARRIVAL_SQL}),
numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER arrival)::INTEGER AS version_no
    FROM marked {_BY_ARRIVAL_SQL}),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY numero_controle, version_no) AS deliveries
    FROM numbered)""",
    f"""
SELECT numero_controle, version_no, record_id, received_at AS valid_from,
    lead(received_at) OVER arrival AS valid_to, deliveries, objeto_compra, valor_total_estimado,
    situacao_compra_id, data_encerramento_proposta
FROM counted WHERE starts {_BY_ARRIVAL_SQL}""",
)


def deadline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deadline change and its type, such as extended, shortened, set or removed."""
    return history.find_deadline_changes(setup.records(spark, data_dir))


DEADLINE_CHANGES_SQL = sql.build_query(
    sql.RECORDS,
    f"""
moves AS (
    SELECT record_id, numero_controle, data_encerramento_proposta AS new_deadline,
        lag(data_encerramento_proposta) OVER arrival AS old_deadline
    FROM records WHERE numero_controle IS NOT NULL {_BY_ARRIVAL_SQL}
    QUALIFY row_number() OVER arrival > 1 AND old_deadline IS DISTINCT FROM new_deadline)""",
    f"""
SELECT record_id, numero_controle, old_deadline, new_deadline,
    (new_day - old_day)::INTEGER AS shift_days,
    CASE WHEN old_day IS NULL AND new_day IS NULL THEN 'unreadable'
         WHEN old_day IS NULL THEN 'set' WHEN new_day IS NULL THEN 'removed'
         WHEN new_day > old_day THEN 'extended' WHEN new_day < old_day THEN 'shortened'
         ELSE 'same_day' END AS change_kind
FROM (SELECT *, {sql.day("old_deadline")} AS old_day, {sql.day("new_deadline")} AS new_day
      FROM moves)""",
)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and the mean time spent in the previous status."""
    return history.summarize_status_transitions(setup.records(spark, data_dir))


STATUS_TRANSITIONS_SQL = sql.build_query(
    sql.RECORDS,
    f"""
stretches AS (
    SELECT numero_controle, record_id, received_at, situacao_compra_id AS to_status FROM records
    WHERE numero_controle IS NOT NULL AND situacao_compra_id IS NOT NULL {_BY_ARRIVAL_SQL}
    QUALIFY situacao_compra_id IS DISTINCT FROM lag(situacao_compra_id) OVER arrival),
moves AS (
    SELECT numero_controle, to_status, lag(to_status) OVER arrival AS from_status,
        (epoch_us(received_at) - epoch_us(lag(received_at) OVER arrival)) / 3.6e9 AS stay
    FROM stretches {_BY_ARRIVAL_SQL})""",
    """
SELECT from_status, to_status, count(*) AS transitions,
    count(DISTINCT numero_controle) AS notices, avg(stay) AS mean_stay_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL""",
)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notices whose last received record is older than a previously received version."""
    return history.find_stale_overwrites(setup.records(spark, data_dir))


STALE_OVERWRITES_SQL = sql.build_query(
    sql.RECORDS,
    r"""
timed AS (
    SELECT numero_controle, record_id, data_encerramento_proposta AS deadline,
        CASE WHEN regexp_matches(data_atualizacao,
                '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(left(data_atualizacao, 19) AS TIMESTAMP) END AS updated
    FROM records),
kept AS (FROM timed QUALIFY record_id = max(record_id) OVER (PARTITION BY numero_controle)),
freshest AS (
    FROM timed WHERE updated IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY numero_controle ORDER BY updated DESC, record_id DESC) = 1)""",
    """
SELECT numero_controle, k.record_id AS kept_record_id, f.record_id AS freshest_record_id,
    date_diff('second', k.updated, f.updated) AS seconds_behind,
    k.deadline IS DISTINCT FROM f.deadline AS deadline_differs
FROM kept k JOIN freshest f USING (numero_controle) WHERE k.updated < f.updated""",
)


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's first-seen notices and those repeated, added or dropped since the last."""
    return overlap_between_runs(setup.records(spark, data_dir))


RUN_OVERLAP_SQL = sql.build_query(
    sql.RECORDS,
    """
sets AS (SELECT DISTINCT run_id, numero_controle FROM records WHERE numero_controle IS NOT NULL),
extracts AS (
    SELECT run_id, count(*) AS records, count(*) - count(numero_controle) AS keyless,
        count(DISTINCT numero_controle) AS notices, lag(run_id) OVER (ORDER BY run_id) AS previous
    FROM records GROUP BY run_id),
compared AS (
    SELECT *,
        (SELECT count(*) FROM sets a JOIN sets b USING (numero_controle)
         WHERE a.run_id = e.run_id AND b.run_id = e.previous) AS repeated,
        (SELECT count(*) FROM sets WHERE run_id = e.previous) AS previous_notices,
        (SELECT count(*) FROM (SELECT min(run_id) AS run_id FROM sets GROUP BY numero_controle)
         WHERE run_id = e.run_id) AS first_seen
    FROM extracts e)""",
    """
SELECT run_id, records, keyless, notices, repeated, notices - repeated AS added,
    previous_notices - repeated AS departed, first_seen
FROM compared""",
)
