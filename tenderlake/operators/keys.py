"""Deduplicate rows by key and detect duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, count, desc, lit, row_number

from tenderlake.schema import KEY

NULL_SAFE_KEY = "_slot"


def with_null_safe_key(df: DataFrame, key: Column | str = KEY) -> DataFrame:
    """Add a non-null join key derived from the notice key. All null keys map to the same value.

    A null-safe join would reshuffle rows that are already grouped by key. Grouping and joining
    on this column share a single shuffle.
    """
    return df.withColumn(NULL_SAFE_KEY, coalesce(concat(lit("="), key), lit("")))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in
    every task before the shuffle, so large groups do not cause skew.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def latest_per_key(
    records: DataFrame, key: str = KEY, arrival: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the latest record for each key by arrival order, ignoring its date fields."""
    return top_per_group(
        records, [key], [desc(name) for name in arrival], 1, "_n"
    ).drop("_n")


def earliest_per_key(
    records: DataFrame, key: str = KEY, arrival: str = "record_id"
) -> DataFrame:
    """Return the earliest record for each key by arrival order."""
    return top_per_group(records, [key], [arrival], 1, "_n").drop("_n")


def find_duplicate_keys(notices: DataFrame) -> DataFrame:
    """Return duplicate keys with their `row_count`. Null keys are treated as equal."""
    key_counts = notices.groupBy(KEY).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1)


def select_keyed_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the key and the given columns from records with a non-null key."""
    return records.select(KEY, *columns).filter(col(KEY).isNotNull())
