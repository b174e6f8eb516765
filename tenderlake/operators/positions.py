"""Filter Parquet rows by file position to avoid shuffling the rows themselves.

A large batch of keys cannot be broadcast, and joining it shuffles every column of the other side.
Bitmaps of the matching row positions take about two bits per row, so they can be broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    getbit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

POSITION = "_position"
FILE_PATH = "_path"

# Each bitmap covers 4,096 rows of one file and takes at most 1 kB.
MAX_BROADCAST_BITMAPS = 50_000

_BLOCK = [FILE_PATH, "_block"]


def position(file: Column | None = None) -> Column:
    """Return a row's file path and row index. Pass a shorter ID as `file` to reduce sort size."""
    path = col("_metadata.file_path") if file is None else file
    return struct(path.alias("file_path"), "_metadata.row_index").alias(POSITION)


def build_position_bitmaps(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate row positions into one bitmap per file block that contains any of the rows.

    Separate bitmaps are built for each combination of `group_cols` values.
    """
    return (
        _with_bitmap_offsets(df)
        .groupBy(*group_cols, *_BLOCK, "_word")
        .agg(bit_or(expr("shiftleft(1L, _bit)")).alias("bits"))
        .groupBy(*group_cols, *_BLOCK)
        .agg(map_from_entries(collect_list(struct("_word", "bits"))).alias("_bitmap"))
    )


def split_by_bitmaps(df: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by position, broadcasting the bitmaps."""
    return _split(df, broadcast(bitmaps))


def filter_by_bitmaps(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Keep rows whose position is in the bitmaps. Use a shuffle join if too many to broadcast."""
    can_broadcast = bitmaps.count() <= MAX_BROADCAST_BITMAPS
    return _split(df, bitmaps.hint("broadcast" if can_broadcast else "shuffle_hash"))[0]


def _split(df: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    joined_df = _with_bitmap_offsets(df).join(bitmaps, _BLOCK, "left")
    is_match = getbit(try_element_at("_bitmap", "_word"), "_bit").eqNullSafe(1)
    columns = df.drop(POSITION).columns
    return joined_df.filter(is_match).select(*columns), joined_df.filter(
        ~is_match
    ).select(*columns)


def _with_bitmap_offsets(df: DataFrame) -> DataFrame:
    row_index = col(POSITION)["row_index"]
    return df.withColumns(
        {
            FILE_PATH: col(POSITION)["file_path"],
            "_block": shiftright(row_index, 12),
            "_word": (shiftright(row_index, 6) % 64).cast("int"),
            "_bit": (row_index % 64).cast("int"),
        }
    )
