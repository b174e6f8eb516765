"""Join helpers that handle data skew."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tenderlake.operators.slices import SLICE, Cuts, shuffle_partitions
from tenderlake.sources.workspace import materialize

MAX_BROADCAST_ROWS = 200_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    union_df = union_by_name(*summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most `max_rows` rows.

    Larger tables use a shuffle join. Materializing reduces their plan to a plain scan, which lets
    adaptive query execution split skewed partitions on the other side.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Rows are salted by a hash of `salt_by`, and a group's aggregates are replicated only for the
    salts present in that group. Rows with a null key belong to no group and get null aggregates.
    """
    num_salts = 4 * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(
            collect_set("_salt").alias("_salt"),
            *(aggregates[name].alias(name) for name in aggregates),
        )
        .withColumn("_salt", explode("_salt"))
    )
    return salted_df.join(aggregated_df, [key, "_salt"], "left").drop("_salt")


def join_on_range(
    points_df: DataFrame,
    value: str,
    ranges_df: DataFrame,
    low: str,
    high: str | None = None,
) -> DataFrame:
    """Join each point to the ranges containing its value. Without `high`, ranges are open-ended.

    Values are binned and each range is replicated to every bin it overlaps, which replaces the
    nested loop join of a plain range condition with an equi-join.
    """
    bins = Cuts.of(ranges_df.select(low))
    if high is None:
        last_bin = lit(len(bins.points))
        in_range = col(value) >= col(low)
    else:
        ranges_df = ranges_df.filter(col(low) <= col(high))
        last_bin = bins.slice_of(high)
        in_range = col(value).between(col(low), col(high))
    binned_ranges_df = ranges_df.withColumn(
        SLICE, explode(sequence(bins.slice_of(low), last_bin))
    )
    binned_points_df = points_df.withColumn(SLICE, bins.slice_of(value))
    return (
        binned_points_df.join(broadcast_if_small(binned_ranges_df), SLICE)
        .filter(in_range)
        .drop(SLICE)
    )
