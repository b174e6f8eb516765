"""Reconstruct notice change history from deliveries, since the table keeps only current state.

`raw` refers to landed records and `records` to normalised ones. Records without a key have no
history and are ignored, and rows are deduplicated by `record_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    max_by,
    struct,
    when,
)

from tenderlake.functions.dates import day_of, parse_timestamp_seconds, seconds_between
from tenderlake.functions.text import concat_matching_names
from tenderlake.operators.keys import earliest_per_key, select_keyed_records
from tenderlake.operators.merge import join_with_stored
from tenderlake.operators.normalize import fingerprint, normalize
from tenderlake.operators.slices import SlicedOrdering
from tenderlake.schema import DEADLINE, FIELDS, KEY, NOTICE_COLUMNS, STATUS
from tenderlake.sources.versions import VersionedFolder
from tenderlake.sources.workspace import materialize


def _arrival_order(records: DataFrame) -> SlicedOrdering:
    return SlicedOrdering(records, ["record_id"], KEY)


def _filter_value_changes(
    df: DataFrame,
    order: SlicedOrdering,
    column: str,
    extra_cols: Sequence[Column | str],
) -> DataFrame:
    """Keep each key's first record and any where `column` differs from the previous record."""
    previous = col("previous")
    changed = previous.isNull() | ~previous[column].eqNullSafe(col(column))
    return (
        order.annotate(df.distinct(), [column])
        .filter(changed)
        .select(KEY, "record_id", *extra_cols)
    )


def notice_versions(raw: DataFrame) -> DataFrame:
    """Return every version of each notice with all 41 fields and its validity period (SCD Type 2).

    A version starts whenever a record differs from the previous one, so reverting to earlier values
    creates a new version. Changes are detected on fingerprints; wide rows are shuffled only once.
    """
    row_hash = fingerprint().alias("content")
    hashes = materialize(
        select_keyed_records(normalize(raw), "record_id", "received_at", row_hash)
    )
    order = _arrival_order(hashes)
    seq_cols = [
        col("position").alias("delivery_no"),
        col("total").alias("last_delivery_no"),
    ]
    changes = _filter_value_changes(
        hashes, order, "content", ["received_at", *seq_cols]
    )
    next_version_start = coalesce("following.delivery_no", col("last_delivery_no") + 1)
    versions = order.annotate(changes, ["received_at", "delivery_no"]).select(
        "record_id",
        col("position").cast("int").alias("version_no"),
        col("following.received_at").alias("valid_to"),
        (next_version_start - col("delivery_no")).alias("deliveries"),
    )
    first_records = earliest_per_key(raw, "record_id").join(versions, "record_id")
    validity = [col("received_at").alias("valid_from"), "valid_to", "deliveries"]
    return normalize(first_records).select(
        "record_id", "version_no", *validity, *NOTICE_COLUMNS
    )


def write_history(raw: DataFrame, path: str) -> DataFrame:
    """Write `notice_versions` under `path` and return the persisted result."""
    return VersionedFolder(raw.sparkSession, path).save(notice_versions(raw))


def find_deadline_changes(records: DataFrame) -> DataFrame:
    """Return records that change a notice's deadline string, with the day shift and change kind."""
    deadlines = select_keyed_records(
        records, "record_id", col(DEADLINE).alias("new_deadline")
    )
    old_day = day_of(col("previous.new_deadline"))
    new_day = day_of(col("new_deadline"))
    shift_days = datediff(new_day, old_day)
    change_kind = (
        when(shift_days > 0, "extended")
        .when(shift_days < 0, "shortened")
        .when(shift_days == 0, "same_day")
        .when(new_day.isNotNull(), "set")
        .when(old_day.isNotNull(), "removed")
        .otherwise("unreadable")
    )
    order = _arrival_order(records)
    return (
        _filter_value_changes(
            deadlines, order, "new_deadline", ["previous", "new_deadline"]
        )
        .filter(col("previous").isNotNull())
        .select(
            "record_id",
            KEY,
            col("previous.new_deadline").alias("old_deadline"),
            "new_deadline",
            shift_days.alias("shift_days"),
            change_kind.alias("change_kind"),
        )
    )


def summarize_status_transitions(records: DataFrame) -> DataFrame:
    """Return transition counts and the mean time in the previous status for each status pair."""
    order = _arrival_order(records)
    statuses = select_keyed_records(records, "record_id", "received_at", STATUS).dropna(
        subset=STATUS
    )
    changes = _filter_value_changes(statuses, order, STATUS, ["received_at", STATUS])
    dwell_seconds = seconds_between(col("previous.received_at"), col("received_at"))
    return (
        order.annotate(changes, ["received_at", STATUS])
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous")[STATUS].alias("from_status"), col(STATUS).alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(KEY).alias("notices"),
            (F.sum(dwell_seconds).cast("double") / count("*") / 3600).alias(
                "mean_stay_hours"
            ),
        )
    )


def find_stale_overwrites(records: DataFrame) -> DataFrame:
    """Find notices whose last received record has an older update time than an earlier record."""
    updated_at = parse_timestamp_seconds(col("data_atualizacao")).alias("updated")
    version = struct("updated", "record_id", DEADLINE)
    last_received = col("kept")
    freshest = col("freshest")
    lag_seconds = seconds_between(last_received["updated"], freshest["updated"])
    return (
        select_keyed_records(records, "record_id", updated_at, DEADLINE)
        .groupBy(KEY)
        .agg(
            max_by(version, "record_id").alias("kept"), F.max(version).alias("freshest")
        )
        .filter(last_received["updated"] < freshest["updated"])
        .select(
            KEY,
            last_received["record_id"].alias("kept_record_id"),
            freshest["record_id"].alias("freshest_record_id"),
            lag_seconds.cast("bigint").alias("seconds_behind"),
            (~last_received[DEADLINE].eqNullSafe(freshest[DEADLINE])).alias(
                "deadline_differs"
            ),
        )
    )


def change_feed(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Preview a load's inserts and updates, listing the fields it would change or set to null.

    As in the load itself, records without a key are treated as a single notice.
    """
    changed, nulled = {}, {}
    for field in sorted(FIELDS, key=lambda field: field.flat_name):
        old = f"stored.{field.path}"
        new = f"incoming.{field.path}"
        changed[field.flat_name] = expr(
            f"stored IS NOT NULL AND {old} IS DISTINCT FROM {new}"
        )
        nulled[field.flat_name] = expr(f"{old} IS NOT NULL AND {new} IS NULL")
    return (
        join_with_stored(stored, raw, "left")
        .filter(col("merge_action") != "unchanged")
        .select(
            f"incoming.{KEY}",
            "merge_action",
            "record_id",
            concat_matching_names(changed).alias("changed_fields"),
            concat_matching_names(nulled).alias("erased_fields"),
        )
    )
