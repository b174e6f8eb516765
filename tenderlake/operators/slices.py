"""Compute row numbers and lag/lead values without sorting a table or a hot key in one task.

A window processes each partition in a single task. This module range-partitions rows into slices
of similar size, runs windows within each slice, and combines them using per-slice summaries. Slice
boundaries come from a bounded sample and affect only the distribution of work, never the result.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from tenderlake.sources.workspace import materialize

SLICE = "_slice"

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def _sorted_sample(df: DataFrame) -> tuple[list[Row], int]:
    """Return a sorted sample of bounded size and the number of sampled rows per slice."""
    row_count = df.count()
    num_slices = min(
        MAX_SLICES,
        max(4 * shuffle_partitions(df.sparkSession), row_count // ROWS_PER_SLICE),
    )
    target_size = num_slices * SAMPLES_PER_SLICE
    sampled_df = (
        df.sample(target_size / row_count, seed=0) if row_count > target_size else df
    )
    sample = sampled_df.orderBy(*df.columns).take(2 * target_size)
    return sample, max(1, len(sample) // num_slices)


@dataclass(frozen=True)
class Cuts:
    """Ascending range boundaries that split rows into slices by string and numeric columns."""

    points: list[Row]
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame) -> "Cuts":
        """Compute boundaries that split `df`, sorted by all columns, into similar-sized slices."""
        sample, step = _sorted_sample(df)
        return cls(sample[step::step], df.schema)

    def slice_of(self, *columns: str) -> Column:
        """Find a row's slice index, the number of boundaries at or below it, by binary search."""
        if not self.points:
            return lit(0)
        schema = self.schema.toNullable()
        boundaries = _array_literal([point.asDict() for point in self.points], schema)
        row = struct(*columns).cast(schema)
        strides = lit(
            [2**power for power in reversed(range(len(self.points).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(boundaries, index + stride - 1) <= row
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides, lit(0), advance)


def with_rank(df: DataFrame, order: Sequence[str], rank_col: str) -> DataFrame:
    """Add a global 1-based row number in ascending order, nulls first. The input is read once."""
    df = materialize(df)
    cuts = Cuts.of(df.select(*order))
    sliced_df = df.withColumn(SLICE, cuts.slice_of(*order))
    slice_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(len(cuts.points))), initial=0
    )
    rank_in_slice = row_number().over(Window.partitionBy(SLICE).orderBy(*order))
    rank = get(_array_literal(list(offsets), LongType()), SLICE) + rank_in_slice
    return sliced_df.withColumn(rank_col, rank).drop(SLICE)


class SlicedOrdering:
    """An ascending ordering within each non-null key that splits only hot keys into slices.

    `reference_df` is sampled once to detect hot keys and choose their boundaries. It only needs
    to approximate the data passed to `annotate`, so use the cheapest representative DataFrame.
    """

    def __init__(self, reference_df: DataFrame, order: Sequence[str], key: str) -> None:
        self.order = list(order)
        self.key = key
        sort_keys_df = reference_df.select(key, *order)
        sample, step = _sorted_sample(sort_keys_df)
        key_counts = Counter(row[key] for row in sample if row[key] is not None)
        boundaries = [
            row
            for row in sample[step::step]
            if key_counts[row[key]] >= SAMPLES_PER_SLICE
        ]
        self.cuts = Cuts(boundaries, sort_keys_df.schema)

    def annotate(self, df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Add four window columns. Catalyst prunes any that are unused.

        - `position`: the 1-based row number within the key.
        - `total`: the row count for the key.
        - `previous`, `following`: the order columns and `extra_cols` of adjacent rows, or null.
        """
        payload = struct(*self.order, *extra_cols)
        if not self.cuts.points:
            return _with_window_columns(
                df, [self.key], self.order, lit(1), payload, payload
            )

        partition_cols = [self.key, SLICE]
        is_hot = col(self.key).isin(
            sorted({point[self.key] for point in self.cuts.points})
        )
        slice_index = when(is_hot, self.cuts.slice_of(self.key, *self.order)).otherwise(
            0
        )
        sliced_df = df.withColumn(SLICE, slice_index)
        # Each boundary adds at most two (key, slice) groups, which bounds the broadcast size.
        slice_summaries = broadcast(self._seams(sliced_df.filter(is_hot), payload))
        return (
            _with_window_columns(
                sliced_df, partition_cols, self.order, lit(1), payload, payload
            )
            .join(slice_summaries, partition_cols, "left")
            .select(
                *df.columns,
                (col("position") + coalesce("_seam.before", lit(0))).alias("position"),
                coalesce("_seam.total", "total").alias("total"),
                coalesce("previous", "_seam.previous").alias("previous"),
                coalesce("following", "_seam.following").alias("following"),
            )
        )

    def _seams(self, hot_df: DataFrame, payload: Column) -> DataFrame:
        """Return the row offset, key total and adjacent rows for each slice of a hot key."""
        slice_stats = hot_df.groupBy(self.key, SLICE).agg(
            count("*").alias("size"),
            F.min(payload).alias("first"),
            F.max(payload).alias("last"),
        )
        row_count = col("size")
        first = col("first")
        last = col("last")
        offset = (col("position") - row_count).alias("before")
        summary = struct(offset, "total", "previous", "following")
        windowed_df = _with_window_columns(
            slice_stats, [self.key], [SLICE], row_count, first, last
        )
        return windowed_df.select(self.key, SLICE, summary.alias("_seam"))


def _with_window_columns(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    row_count: Column,
    first: Column,
    last: Column,
) -> DataFrame:
    """Add the `annotate` columns using a plain window, weighting each row by `row_count`."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.sum(row_count).over(running_window),
            "total": F.sum(row_count).over(full_window),
            "previous": lag(last).over(window),
            "following": lead(first).over(window),
        }
    )
