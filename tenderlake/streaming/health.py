"""Streaming metrics for source health, text model health, and arrival-to-label latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    size,
    window,
)

from tenderlake.arguments import DEFAULT_CALLS_PER_SECOND
from tenderlake.functions.dates import add_days, seconds_between
from tenderlake.functions.segments import SEGMENTS, extract_segments
from tenderlake.operators.joins import union_by_name
from tenderlake.operators.keys import select_keyed_records, top_per_group
from tenderlake.operators.pages import validate_pages
from tenderlake.schema import KEY
from tenderlake.sources.versions import BatchLog
from tenderlake.streaming.job import (
    StreamJob,
    for_each_batch,
    upsert_aggregates,
    make_batch_log_handler,
    deduplicate_stream,
)


def monitor_fetch_health(pages: DataFrame, output: str) -> StreamJob:
    """Count responses, retries, timeouts, HTTP errors, bad bodies and records per 10 minutes."""
    problem = col("problem")
    metrics_df = (
        validate_pages(pages)
        .groupBy(window("fetched_at", "10 minutes")["start"].alias("window_start"))
        .agg(
            count("*").alias("responses"),
            count_if(col("attempt") > 1).alias("retry_responses"),
            count_if(problem == "timeout").alias("timeouts"),
            count_if(problem == "http_error").alias("http_errors"),
            count_if(problem == "bad_body").alias("bad_bodies"),
            F.sum("records").alias("records"),
        )
    )
    return upsert_aggregates(metrics_df, ["window_start"], output)


def monitor_model_health(
    calls: DataFrame,
    output: str,
    segments: Sequence[str] = SEGMENTS,
    calls_per_second: float = DEFAULT_CALLS_PER_SECOND,
) -> StreamJob:
    """Count calls, failures and replies with no segment per 1-hour window (15-minute slide)."""
    reply = col("reply")
    flagged_df = calls.select(
        "call_id",
        "called_at",
        reply.isNull().alias("failed"),
        (reply.isNotNull() & (size(extract_segments(reply, segments)) == 0)).alias(
            "unusable"
        ),
    )
    metrics_df = (
        deduplicate_stream(flagged_df, ["call_id"])
        .groupBy(
            window("called_at", "1 hour", "15 minutes")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failures"),
            count_if("unusable").alias("fallbacks"),
        )
        .withColumns(
            {
                "failure_rate": col("failures") / col("calls"),
                "over_limit": col("calls") > 3600 * calls_per_second,
            }
        )
    )
    return upsert_aggregates(metrics_df, ["window_start"], output)


def track_time_to_label(records: DataFrame, calls: DataFrame, output: str) -> StreamJob:
    """Track each notice's first arrival and the first successful call within a day after it.

    Events can be out of order: a reply may be read before its notice, and a late record with an
    earlier arrival time shifts the one-day window. A stream-stream join could therefore never emit
    a final row. Instead, the state store holds, per key and date, the first arrival and the calls
    on that date and the next, so no state row grows with a key's history. Each micro-batch appends
    the dates it updates, and the result is the latest row for each key's earliest date.
    """
    call_date = col("called_at").cast("date")
    candidate_date = explode(array(call_date, date_sub(call_date, 1))).alias("date")
    events_df = union_by_name(
        select_keyed_records(
            records, "received_at", col("received_at").cast("date").alias("date")
        ),
        select_keyed_records(
            calls.filter(col("reply").isNotNull()), "called_at", candidate_date
        ),
    )
    daily_df = events_df.groupBy(KEY, "date").agg(
        F.min("received_at").alias("first_received_at"),
        collect_set("called_at").alias("calls"),
    )
    first_arrival = col("first_received_at")
    calls_in_window = F.filter(
        "calls", lambda ts: ts.between(first_arrival, add_days(first_arrival, 1))
    )
    updates_df = daily_df.select(
        KEY, first_arrival, array_min(calls_in_window).alias("labelled_at")
    )

    def compute_latency(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.filter(first_arrival.isNotNull()).select(
            "*",
            seconds_between(first_arrival, col("labelled_at"))
            .cast("bigint")
            .alias("wait_seconds"),
            lit(batch_id).cast("bigint").alias("batch_id"),
        )

    log = BatchLog(
        records.sparkSession, f"{output}/waits", compute_latency(updates_df, 0).schema
    )

    def read_result() -> DataFrame:
        current_df = top_per_group(
            log.read(), [KEY], [first_arrival, desc("batch_id")], 1, "place"
        )
        return current_df.drop("place", "batch_id")

    return for_each_batch(
        updates_df, make_batch_log_handler(log, compute_latency), output, read_result
    )
