"""Reports on label quality, the labelling backlog and model calls."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_and,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    element_at,
    floor,
    least,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from tenderlake.arguments import DEFAULT_LABEL_LIMIT
from tenderlake.functions.dates import day_of, timestamp_literal, extract_year_month
from tenderlake.functions.numbers import array_sum
from tenderlake.functions.predicates import is_open, is_pending
from tenderlake.functions.segments import SEGMENTS, resolve_segment, extract_segments
from tenderlake.functions.text import text_digest
from tenderlake.operators.joins import join_null_safe, with_group_aggregates
from tenderlake.operators.keys import (
    NULL_SAFE_KEY,
    select_keyed_records,
    latest_per_key,
    top_per_group,
    with_null_safe_key,
)
from tenderlake.operators.slices import with_rank
from tenderlake.schema import DEADLINE, KEY, LABEL, PUBLISHED, TEXT


def resolved_calls(calls: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Return deduplicated successful calls with each reply's label and matched segment count."""
    reply = col("reply")
    resolved = calls.filter(reply.isNotNull()).select(
        "call_id",
        KEY,
        resolve_segment(reply, segments).alias(LABEL),
        F.size(extract_segments(reply, segments)).alias("labels_matched"),
    )
    return resolved.distinct()


def label_confusion_matrix(
    calls: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Count (first label, last label) pairs for notices with at least two successful calls.

    `share` is the pair's fraction of all such notices with the same first label.
    """
    label = resolve_segment(col("reply"), segments).alias(LABEL)
    first_label_window = Window.partitionBy("first_label")
    return (
        select_keyed_records(calls.filter(col("reply").isNotNull()), "call_id", label)
        .groupBy(KEY)
        .agg(
            min_by(LABEL, "call_id").alias("first_label"),
            max_by(LABEL, "call_id").alias("last_label"),
            (F.min("call_id") < F.max("call_id")).alias("asked_again"),
        )
        .filter("asked_again")
        .groupBy("first_label", "last_label")
        .agg(count("*").alias("notices"))
        .withColumn("share", col("notices") / F.sum("notices").over(first_label_window))
    )


def stuck_notices(
    notices: DataFrame, calls: DataFrame, batch_size: int = DEFAULT_LABEL_LIMIT
) -> DataFrame:
    """Return pending notices whose calls have all failed, flagging those in the next batch.

    Batches are selected in key order, so such notices at the head of the queue block the others.
    """
    backlog = with_rank(notices.filter(is_pending()).select(KEY), [KEY], "backlog_rank")
    always_failing = (
        calls.select(
            KEY, "call_id", "error_message", col("reply").isNull().alias("failed")
        )
        .distinct()
        .groupBy(KEY)
        .agg(
            count("*").alias("failed_calls"),
            max_by("error_message", "call_id").alias("last_error"),
            bool_and("failed").alias("failed"),
        )
        .filter("failed")
        .drop("failed")
    )
    stuck = join_null_safe(backlog, always_failing, [KEY])
    return stuck.withColumn("blocks_batch", col("backlog_rank") <= batch_size)


def failure_causes(calls: DataFrame) -> DataFrame:
    """Count failed calls, affected notices and notices that later succeeded, per error message.

    Transient errors are worth retrying; the others need manual investigation.
    """
    failed = col("failed")
    outcomes = (
        select_keyed_records(
            calls, "call_id", "error_message", col("reply").isNull().alias("failed")
        )
        .groupBy(KEY, "failed", "error_message")
        .agg(
            count_distinct("call_id").alias("calls"),
            F.max("call_id").alias("last_call"),
        )
    )
    last_success = F.max(when(~failed, col("last_call")))
    return (
        with_group_aggregates(outcomes, KEY, "last_call", last_success=last_success)
        .filter(failed)
        .groupBy("error_message")
        .agg(
            F.sum("calls").alias("failed_calls"),
            count("*").alias("notices"),
            count_if(col("last_success") > col("last_call")).alias("recovered"),
        )
    )


def find_expiring_backlog(
    notices: DataFrame, as_of: datetime, batch_size: int = DEFAULT_LABEL_LIMIT
) -> DataFrame:
    """Return open pending notices that will close before being labelled, at one batch per day."""
    backlog = with_rank(
        notices.filter(is_pending()).select(KEY, DEADLINE), [KEY, DEADLINE], "place"
    )
    days_left = datediff(day_of(col(DEADLINE)), timestamp_literal(as_of).cast("date"))
    days_to_wait = floor((col("place") - 1) / batch_size)
    return (
        backlog.filter(is_open(as_of))
        .select(
            KEY,
            DEADLINE,
            days_left.alias("days_left"),
            days_to_wait.alias("days_to_wait"),
        )
        .filter(col("days_to_wait") > col("days_left"))
    )


def labels_from_same_text(
    notices: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """For each pending notice, return the most frequent label among notices with the same text.

    Matching ignores case and repeated whitespace. Ties are broken by the order of `segments`.
    """
    text_hashes = notices.filter(col(TEXT).isNotNull()).select(
        KEY, LABEL, text_digest(col(TEXT)).alias("digest")
    )
    votes = array(*(count_if(col(LABEL) == segment) for segment in segments))
    max_votes = array_max("votes")
    top_label = element_at(
        lit(list(segments)), array_position("votes", max_votes).cast("int")
    )
    return (
        with_group_aggregates(text_hashes, "digest", KEY, votes=votes)
        .filter(col(LABEL).isNull())
        .select(
            KEY,
            when(max_votes > 0, top_label).alias(LABEL),
            array_sum("votes", "bigint").alias("donors"),
            max_votes.alias("agreeing_donors"),
        )
    )


def find_stale_labels(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return labelled notices whose text a load would change while preserving the old label."""
    labelled = with_null_safe_key(stored.filter(col(LABEL).isNotNull()))
    incoming = with_null_safe_key(records).select(
        NULL_SAFE_KEY, col(TEXT).alias("new_text"), "record_id"
    )
    return (
        labelled.select(NULL_SAFE_KEY, KEY, LABEL, col(TEXT).alias("old_text"))
        .join(latest_per_key(incoming, NULL_SAFE_KEY), NULL_SAFE_KEY)
        .filter(~col("old_text").eqNullSafe(col("new_text")))
        .withColumn("can_relabel", col("new_text").isNotNull())
        .drop(NULL_SAFE_KEY)
    )


def backlog_by_month(
    notices: DataFrame, as_of: datetime, batch_size: int = DEFAULT_LABEL_LIMIT
) -> DataFrame:
    """Count labelled notices, pending notices and remaining batches per publication month."""
    return notices.groupBy(
        extract_year_month(col(PUBLISHED)).alias("publication_month")
    ).agg(
        count("*").alias("notices"),
        count(LABEL).alias("labelled"),
        count_if(is_pending()).alias("pending"),
        count_if(col(LABEL).isNull() & col(TEXT).isNull()).alias("no_text"),
        count_if(is_pending() & is_open(as_of)).alias("pending_open"),
        ceil(count_if(is_pending()) / batch_size).alias("runs_needed"),
    )


def sample_per_segment(notices: DataFrame, size: int = 100, seed: int = 1) -> DataFrame:
    """Return a stratified sample of up to `size` notices per segment for manual label review.

    Rows are ordered by a seeded hash, so the sample does not depend on row order or partitioning.
    `weight` is the number of notices that each sampled row represents.
    """
    candidates = notices.select(KEY, LABEL, TEXT).dropna(subset=[LABEL, TEXT])
    sample_order = [xxhash64(lit(seed), KEY, TEXT), KEY, TEXT]
    weight = count("*") / least(count("*"), lit(size))
    return (
        top_per_group(candidates, [LABEL], sample_order, size, "draw")
        .join(candidates.groupBy(LABEL).agg(weight.alias("weight")), LABEL)
        .select(KEY, LABEL, TEXT, "weight")
    )
