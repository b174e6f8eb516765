"""Upsert batches of raw records that are too large to sort in full.

The latest record per key is selected using only keys and row positions. Superseded records are
never shuffled, and only updates to existing keys are joined, using enough partitions for each to
fit in memory.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tenderlake.operators.joins import union_by_name
from tenderlake.operators.keys import NULL_SAFE_KEY, latest_per_key, with_null_safe_key
from tenderlake.operators.merge import upsert_raw_records, upsert_latest_records
from tenderlake.operators.normalize import cleaned_key, normalize
from tenderlake.operators.positions import (
    POSITION,
    build_position_bitmaps,
    filter_by_bitmaps,
    position,
)
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.schema import KEY, RAW_COLUMNS
from tenderlake.sources import workspace

Merge = Callable[[DataFrame], DataFrame]


@contextmanager
def merging(stored: DataFrame, raw: DataFrame) -> Iterator[tuple[DataFrame, Merge]]:
    """Yield the keys a batch may update and a merge function, both valid only within the context.

    The merge function is equivalent to `upsert_raw_records` on any subset of `stored` that contains
    all rows for those keys.
    """
    if raw.count() <= workspace.ROWS_PER_PIECE:
        yield raw.select(
            cleaned_key().alias(KEY)
        ), lambda target_df: upsert_raw_records(target_df, raw)
        return
    source_df = raw.select("record_id", *RAW_COLUMNS)
    with workspace.staged_in_small_files(
        source_df
    ) as staged_df, workspace.staging() as stage:
        records_df = with_null_safe_key(
            staged_df.select("*", position()), cleaned_key()
        )
        latest_df = latest_per_key(
            records_df.select(NULL_SAFE_KEY, "record_id", POSITION), NULL_SAFE_KEY
        )
        existing_keys_df = with_null_safe_key(stored).select(
            NULL_SAFE_KEY, KEY, lit(True).alias("is_stored")
        )
        positions_df = stage(
            latest_df.join(existing_keys_df, NULL_SAFE_KEY, "left").select(
                KEY, POSITION, "is_stored"
            )
        )
        bitmaps_df = stage(build_position_bitmaps(positions_df, "is_stored"))
        updates_df, inserts_df = (
            normalize(filter_by_bitmaps(records_df, bitmaps_df.filter(condition)))
            for condition in (col("is_stored"), isnull("is_stored"))
        )

        def merge(target_df: DataFrame) -> DataFrame:
            # Each target row matches at most one update.
            min_partitions = 2 * target_df.count() // workspace.ROWS_PER_PIECE + 1
            num_partitions = max(min_partitions, shuffle_partitions(raw.sparkSession))
            updated_df = upsert_latest_records(
                target_df, updates_df.repartition(num_partitions, NULL_SAFE_KEY)
            )
            return union_by_name(
                updated_df, upsert_latest_records(target_df.limit(0), inserts_df)
            )

        yield positions_df.filter("is_stored").select(KEY), merge
