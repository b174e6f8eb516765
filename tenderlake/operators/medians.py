"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor

from tenderlake.operators.joins import broadcast_if_small, join_null_safe
from tenderlake.operators.slices import SLICE, Cuts
from tenderlake.sources.workspace import materialize


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of the non-null values in each group.

    Spark's `median` buffers all of a group's values in memory. This function first counts values
    per range slice to locate the median, then shuffles and sorts only the slices that contain it.
    For an even count, the two middle values are averaged. Null is a valid group key.
    """
    values_df = materialize(
        df.select(*keys, value_col).filter(col(value_col).isNotNull())
    )
    sliced_df = values_df.withColumn(
        SLICE, Cuts.of(values_df.select(value_col)).slice_of(value_col)
    )
    lower_rank = floor((col("group_size") + 1) / 2)
    upper_rank = floor(col("group_size") / 2) + 1

    def contains_rank(rank: Column) -> Column:
        return (col("before") < rank) & (rank <= col("before") + col("count"))

    group_window = Window.partitionBy(*keys)
    median_slices = (
        sliced_df.groupBy(*keys, SLICE)
        .count()
        .withColumns(
            {
                "group_size": F.sum("count").over(group_window),
                "before": F.sum("count").over(group_window.orderBy(SLICE))
                - col("count"),
            }
        )
        .filter(contains_rank(lower_rank) | contains_rank(upper_rank))
        .drop("count")
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(value_col)
    return (
        join_null_safe(sliced_df, broadcast_if_small(median_slices), [*keys, SLICE])
        .groupBy(*keys, SLICE, "group_size", "before", value_col)
        .count()
        .withColumn(
            "before", col("before") + F.sum("count").over(slice_window) - col("count")
        )
        .filter(contains_rank(lower_rank) | contains_rank(upper_rank))
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
