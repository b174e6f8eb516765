"""Historical analysis of daily flow runs: request windows, known notices and alerts.

Some window functions here span all runs. They process at most one row per run, so their size grows
with the number of runs rather than with data volume.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tenderlake.arguments import DEFAULT_ALERT_DAYS, DEFAULT_MODALITY, format_as_of
from tenderlake.functions.dates import (
    parse_compact_date_column,
    format_compact_date,
    day_of,
    add_days,
    format_timestamp_seconds,
)
from tenderlake.functions.numbers import total
from tenderlake.operators.joins import join_on_range, union_by_name
from tenderlake.operators.keys import select_keyed_records
from tenderlake.operators.pages import validate_pages
from tenderlake.operators.scans import filter_delivered, walk_validated_pages
from tenderlake.schema import DEADLINE, KEY
from tenderlake.sources.workspace import materialize


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Return each run's date window, alert bounds and validity flag, with defaults applied."""
    as_of = col("as_of")
    today = as_of.cast("date")
    start = coalesce("data_inicial", format_compact_date(date_sub(today, 1)))
    end = coalesce("data_final", format_compact_date(today))
    alert_days = coalesce("dias_alerta", lit(DEFAULT_ALERT_DAYS))
    limit = coalesce("categorization_limit", lit(0))
    is_valid = (parse_compact_date_column(start) <= parse_compact_date_column(end)) & (
        limit >= 0
    )
    return runs.select(
        "run_id",
        start.alias("window_start"),
        end.alias("window_end"),
        format_timestamp_seconds(as_of).alias("alert_from"),
        format_timestamp_seconds(add_days(as_of, alert_days)).alias("alert_to"),
        is_valid.eqNullSafe(True).alias("is_valid"),
    )


def records_in_windows(
    runs: DataFrame, pages: DataFrame, modality: int = DEFAULT_MODALITY
) -> DataFrame:
    """Return the resolved runs with a count of delivered `records` in each valid run's window."""
    resolved_runs = resolve_runs(runs)
    validated_pages = materialize(validate_pages(pages))
    counts_per_request = (
        filter_delivered(validated_pages, walk_validated_pages(validated_pages))
        .filter(col("modalidade") == modality)
        .groupBy("data_inicial", "data_final")
        .agg(F.sum("records").alias("records"))
    )
    counts_per_run = (
        join_on_range(
            counts_per_request,
            "data_inicial",
            resolved_runs.filter("is_valid"),
            "window_start",
        )
        .filter(col("data_final") <= col("window_end"))
        .groupBy("run_id")
        .agg(F.sum("records").alias("records"))
    )
    record_count = when(col("is_valid"), coalesce("records", lit(0)))
    return resolved_runs.join(counts_per_run, "run_id", "left").withColumn(
        "records", record_count
    )


def _deadline_validity_ranges(records: DataFrame) -> DataFrame:
    """Return each key's deadlines with their validity range in runs, [known_from, known_until)."""
    key_window = Window.partitionBy(KEY).orderBy("run_id")
    return (
        records.groupBy(KEY, "run_id")
        .agg(F.max(struct("record_id", DEADLINE)).alias("latest"))
        .select(
            KEY,
            F.max("latest").over(key_window)[DEADLINE].alias(DEADLINE),
            col("run_id").alias("known_from"),
            lead("run_id").over(key_window).alias("known_until"),
        )
    )


def replayed_alerts(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per run and alerted key, using only the records available as of that run."""
    bounds = resolve_runs(runs).select("run_id", "alert_from", "alert_to")
    run_id = col("run_id")
    known_until = col("known_until")
    return (
        join_on_range(
            _deadline_validity_ranges(records),
            DEADLINE,
            bounds,
            "alert_from",
            "alert_to",
        )
        .filter(
            (col("known_from") <= run_id)
            & (known_until.isNull() | (run_id < known_until))
        )
        .select("run_id", KEY)
    )


def alert_history(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Count known notices, alerts and first-time alerts for each run."""
    is_first_alert = col("run_id") == F.min("run_id").over(Window.partitionBy(KEY))
    alerts = replayed_alerts(records, runs).select(
        "run_id", is_first_alert.alias("is_first_alert")
    )
    first_run_per_key = records.groupBy(KEY).agg(F.min("run_id").alias("run_id"))
    events = union_by_name(
        runs.select("run_id", lit(True).alias("is_run")),
        first_run_per_key.select("run_id", lit(True).alias("is_new_key")),
        alerts,
    )
    return (
        events.groupBy("run_id")
        .agg(
            F.sum(count("is_new_key"))
            .over(Window.orderBy("run_id"))
            .alias("known_notices"),
            count("is_first_alert").alias("total_alertas"),
            count_if("is_first_alert").alias("first_alerts"),
            bool_or("is_run").alias("is_run"),
        )
        .filter("is_run")
        .drop("is_run")
    )


def find_missed_alerts(
    records: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return notices that closed before `as_of` without an alert in any run.

    `reason` is 'arrived_late' if the deadline had passed when the notice was first received,
    otherwise 'not_covered'.
    """
    deadline = col(DEADLINE)
    arrived_late = deadline < format_timestamp_seconds(col("first_received_at"))
    return (
        select_keyed_records(records, "record_id", "received_at", DEADLINE)
        .groupBy(KEY)
        .agg(
            max_by(DEADLINE, "record_id").alias(DEADLINE),
            F.min("received_at").alias("first_received_at"),
        )
        .filter(day_of(deadline).isNotNull() & (deadline < format_as_of(as_of)))
        .join(replayed_alerts(records, runs), KEY, "left_anti")
        .withColumn(
            "reason", when(arrived_late, "arrived_late").otherwise("not_covered")
        )
    )


def overlap_between_runs(records: DataFrame) -> DataFrame:
    """Count each run's first-seen keys and those repeated, added or removed since the prior run."""
    has_key = col(KEY).isNotNull()
    counts_per_key = (
        records.groupBy("run_id", KEY)
        .agg(count_distinct("record_id").alias("records"))
        .withColumn(
            "last_seen", lag("run_id").over(Window.partitionBy(KEY).orderBy("run_id"))
        )
    )
    counts_per_last_seen = counts_per_key.groupBy("run_id", "last_seen").agg(
        F.sum("records").alias("records"),
        total(when(~has_key, col("records"))).alias("keyless"),
        count(KEY).alias("notices"),
    )
    # Only the group with the latest `last_seen` can contain keys shared with the previous run.
    counts_per_run = counts_per_last_seen.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in ("records", "keyless", "notices")),
        total(when(col("last_seen").isNull(), col("notices"))).alias("first_seen"),
        F.max(struct("last_seen", "notices")).alias("latest"),
    )
    run_window = Window.orderBy("run_id")
    seen_in_previous_run = col("latest.last_seen") == lag("run_id").over(run_window)
    repeated_count = when(seen_in_previous_run, col("latest.notices")).otherwise(0)
    return counts_per_run.select(
        "run_id",
        "records",
        "keyless",
        "notices",
        repeated_count.alias("repeated"),
        (col("notices") - repeated_count).alias("added"),
        (lag("notices", default=0).over(run_window) - repeated_count).alias("departed"),
        "first_seen",
    )
