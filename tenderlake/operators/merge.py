"""Upsert logic for merging records and labels into the notice table.

The latest record per key by arrival order overwrites all 41 fields, including with nulls, even if
it is older than the stored row. Unmapped columns are preserved: the label and any fields added to
the table later. Null keys are treated as equal, and rows are never deleted.

These are pure functions, so they also work with a catalog table that supports `mergeInto`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tenderlake.operators.joins import union_by_name
from tenderlake.operators.keys import NULL_SAFE_KEY, latest_per_key, with_null_safe_key
from tenderlake.operators.normalize import cleaned_key, normalize
from tenderlake.schema import LABEL, NOTICE_COLUMNS, NOTICE_TABLE, TEXT


def normalize_latest_records(raw_df: DataFrame) -> DataFrame:
    """Add the null-safe key, deduplicate to the latest record per key, then normalise."""
    return normalize(
        latest_per_key(with_null_safe_key(raw_df, cleaned_key()), NULL_SAFE_KEY)
    )


def latest_records_with_counts(raw_df: DataFrame) -> DataFrame:
    """Return the latest record per key, with the key's distinct record count in `deliveries`."""
    delivery_counts = (
        with_null_safe_key(raw_df, cleaned_key())
        .groupBy(NULL_SAFE_KEY)
        .agg(count_distinct("record_id").alias("deliveries"))
    )
    joined_df = normalize_latest_records(raw_df).join(delivery_counts, NULL_SAFE_KEY)
    return joined_df.select(*NOTICE_COLUMNS, "record_id", "deliveries")


def get_unmapped_paths(stored_df: DataFrame, load_schema: StructType) -> list[str]:
    """Return the paths of stored columns and nested fields that are absent from `load_schema`."""
    paths = []
    for column in stored_df.drop("store_id").schema:
        if column.name not in load_schema.names:
            paths.append(column.name)
        elif isinstance(column.dataType, StructType):
            stored_names, mapped_names = (
                column.dataType.names,
                load_schema[column.name].dataType.names,
            )
            paths += [
                f"{column.name}.{name}"
                for name in stored_names
                if name not in mapped_names
            ]
    return paths


def get_latest_positions(
    stored_df: DataFrame,
    arrivals_df: DataFrame,
    position_cols: Sequence[str],
    preserved_paths: Sequence[str],
) -> DataFrame:
    """Return each key's latest arrival position, given narrow rows of key and `position_cols`.

    The result includes the key's `deliveries` count and its stored values at `preserved_paths`,
    for use by `with_preserved_values`. Only those paths and the key are read from `stored_df`.
    It is first filtered to the batch's keys, which avoids shuffling it when the batch is small.
    """
    latest_position = F.max(struct(*position_cols)).alias("last")
    latest_df = (
        with_null_safe_key(arrivals_df)
        .groupBy(NULL_SAFE_KEY)
        .agg(latest_position, count("*").alias("deliveries"))
    )
    values = struct(*(col(path).alias(path) for path in preserved_paths)).alias("_kept")
    preserved_df = (
        with_null_safe_key(stored_df)
        .select(NULL_SAFE_KEY, values)
        .join(latest_df, NULL_SAFE_KEY, "left_semi")
    )
    return latest_df.join(preserved_df, NULL_SAFE_KEY, "left").select(
        "last.*", "_kept", "deliveries"
    )


def with_preserved_values(
    df: DataFrame, columns: Sequence[Column], preserved_paths: Sequence[str]
) -> DataFrame:
    """Select the loaded `columns` and restore the values preserved by `get_latest_positions`."""
    df = df.select(*columns, "_kept", "deliveries")
    for path in preserved_paths:
        (name, _, subfield), value = path.partition("."), col("_kept")[path]
        df = df.withColumn(
            name, col(name).withField(subfield, value) if subfield else value
        )
    return df.drop("_kept")


def _get_field_columns(stored_df: DataFrame) -> list[str]:
    """Return the column names for the 41 standard fields and any added by a field map."""
    return [name for name in stored_df.columns if name not in (LABEL, "store_id")]


def join_with_stored(stored_df: DataFrame, raw_df: DataFrame, how: str) -> DataFrame:
    """Join each key's latest record to its stored notice, as `incoming` and `stored` structs.

    `merge_action` is 'inserted', 'updated' or 'unchanged'. With a full join, notices that are not
    in the batch are marked 'untouched'.
    """
    return _join_with_merge_action(stored_df, normalize_latest_records(raw_df), how)


def _join_with_merge_action(
    stored_df: DataFrame, latest_df: DataFrame, how: str
) -> DataFrame:
    notice = struct(*_get_field_columns(stored_df))
    source_df = union_by_name(stored_df.limit(0), latest_df)
    source_df = source_df.select(NULL_SAFE_KEY, "record_id", notice.alias("incoming"))
    target_df = with_null_safe_key(stored_df).select(
        NULL_SAFE_KEY, LABEL, notice.alias("stored")
    )
    action = (
        when(col("incoming").isNull(), "untouched")
        .when(col("stored").isNull(), "inserted")
        .when(col("incoming") == col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged_notice = col("incoming")
    for path in get_unmapped_paths(stored_df, NOTICE_TABLE):
        merged_notice = merged_notice.withField(path, col(f"stored.{path}"))
    joined_df = source_df.join(target_df, NULL_SAFE_KEY, how).withColumn(
        "incoming", merged_notice
    )
    return joined_df.withColumn("merge_action", action).drop(NULL_SAFE_KEY)


def upsert_raw_records(stored_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the full upserted table, with each row's `merge_action` and source `record_id`."""
    return upsert_latest_records(stored_df, normalize_latest_records(raw_df))


def upsert_latest_records(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Like `upsert_raw_records`, for a batch already processed by `normalize_latest_records`."""
    return (
        _join_with_merge_action(stored_df, latest_df, "full")
        .withColumn("notice", coalesce("incoming", "stored"))
        .select("notice.*", LABEL, "merge_action", "record_id")
    )


def overwrite_labels(
    stored_df: DataFrame, labels_df: DataFrame, relabel_id: str
) -> DataFrame:
    """Return the stored rows that match `labels_df`, with their labels overwritten.

    Expects one new label per key. For auditing, `previous_label` holds the old label and
    `relabelled_in` holds `relabel_id`.
    """
    return (
        with_null_safe_key(stored_df)
        .withColumnRenamed(LABEL, "previous_label")
        .join(with_null_safe_key(labels_df).select(NULL_SAFE_KEY, LABEL), NULL_SAFE_KEY)
        .select(
            *_get_field_columns(stored_df),
            LABEL,
            "previous_label",
            lit(relabel_id).alias("relabelled_in"),
        )
    )


def fill_missing_labels(stored_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Return all stored rows, filling null labels from model predictions where available.

    A prediction is applied only if the stored text still matches the text that was classified.
    The `newly_labelled` audit column flags the updated rows.
    """
    labels_df = (
        with_null_safe_key(predictions_df.filter(col(LABEL).isNotNull()))
        .groupBy(NULL_SAFE_KEY, TEXT)
        .agg(F.min(LABEL).alias("answer"))
    )
    return (
        with_null_safe_key(stored_df)
        .join(labels_df, [NULL_SAFE_KEY, TEXT], "left")
        .withColumn("newly_labelled", col(LABEL).isNull() & col("answer").isNotNull())
        .select(
            *_get_field_columns(stored_df),
            coalesce(LABEL, "answer").alias(LABEL),
            "newly_labelled",
        )
    )
