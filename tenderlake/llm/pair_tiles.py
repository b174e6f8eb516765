"""Count id pairs exactly using direct addressing in a tiled matrix.

Ids are frequency ranks, so most occurrences fall in one corner of the pair matrix. The matrix is
split into square tiles. Tiles with many occurrences are counted in a dense array, without hashing
or sorting. Sparse tiles are counted as sorted coordinate lists.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderlake.llm import arrays
from tenderlake.llm.arrays import Batches
from tenderlake.operators.slices import shuffle_partitions

# A tile spans 2 ** TILE_BITS ids per side, so its dense counts fit in the CPU cache.
TILE_BITS = 8

# The number of occurrences a task counts at a time, and the approximate size of a stripe. Both only
# limit memory usage.
PAIRS_AT_ONCE = 1 << 20

_CELLS = 1 << 2 * TILE_BITS
_DENSE_FROM = _CELLS // 8
_SIDE_MASK = (1 << TILE_BITS) - 1
_COLUMN_BITS = 32


class Pairs(NamedTuple):
    """Pairs of ids below 2 ** 39, with their occurrence counts."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    def take(self, indexer: np.ndarray) -> "Pairs":
        """Select pairs by index array or boolean mask."""
        return Pairs(*(column[indexer] for column in self))


def merge_pair_counts(parts: Iterable[Pairs]) -> Pairs:
    """Sum the counts of each distinct pair across `parts`."""
    left, right, count = (
        np.concatenate(column, dtype=np.int64) for column in zip(*parts)
    )
    encoded_tiles = pa.array(
        (left >> TILE_BITS) << _COLUMN_BITS | right >> TILE_BITS
    ).dictionary_encode()
    tile = encoded_tiles.indices.to_numpy().astype(np.int64)
    cell = (left & _SIDE_MASK) << TILE_BITS | right & _SIDE_MASK

    # Number the dense tiles first so they are contiguous in one array.
    is_sparse_tile = np.bincount(tile) < _DENSE_FROM
    tile_order = np.argsort(is_sparse_tile, kind="stable")
    address = np.argsort(tile_order)[tile] * _CELLS + cell
    sparse_mask = is_sparse_tile[tile]
    dense_counts = _count_dense(address[~sparse_mask], count[~sparse_mask])
    sparse_counts = _count_sorted(address[sparse_mask], count[sparse_mask])

    address, count = map(np.concatenate, zip(dense_counts, sparse_counts))
    tile = encoded_tiles.dictionary.to_numpy()[tile_order][address // _CELLS]
    cell = address % _CELLS
    row = tile >> _COLUMN_BITS
    column = tile & (1 << _COLUMN_BITS) - 1
    return Pairs(
        row << TILE_BITS | cell >> TILE_BITS,
        column << TILE_BITS | cell & _SIDE_MASK,
        count,
    )


def _count_dense(
    address: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.bincount(address, count)
    nonzero = np.flatnonzero(sums)
    return nonzero, sums[nonzero].astype(np.int64)


def _count_sorted(
    address: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(address)
    address = address[order]
    run_starts = np.flatnonzero(arrays.run_start_mask(address))
    return address[run_starts], np.add.reduceat(count[order], run_starts)


def find_frequent_pairs(
    df: DataFrame,
    extract_pairs: Callable[[Batches], Iterator[Pairs]],
    estimated_occurrences: int,
    min_count: int,
) -> DataFrame:
    """Return the pairs (`left`, `right`) whose total `count` is at least `min_count`.

    `extract_pairs` yields the pairs in a partition, and `estimated_occurrences` approximates their
    total across `df`. Each task pre-aggregates its pairs, then hash-partitions the cells into
    stripes. This spreads dense tiles across all tasks and shuffles a frequent pair only once per
    partial count.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    num_stripes = max(8 * num_partitions, estimated_occurrences // PAIRS_AT_ONCE + 1)

    def pre_aggregate(batches: Batches) -> Batches:
        for parts in _buffer_parts(extract_pairs(batches)):
            yield _encode_stripes(merge_pair_counts(parts), num_stripes)

    def merge(batches: Batches) -> Batches:
        for pairs in _aggregate_stripes(batches):
            yield pa.record_batch(pairs.take(pairs.count >= min_count)._asdict())

    return (
        df.mapInArrow(pre_aggregate, "stripe bigint, width int, pairs binary")
        .repartition(num_partitions, "stripe")
        .sortWithinPartitions("stripe")
        .mapInArrow(merge, "left bigint, right bigint, count bigint")
    )


def _buffer_parts(parts: Iterator[Pairs]) -> Iterator[list[Pairs]]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part.count)
        if size >= PAIRS_AT_ONCE:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer


def _encode_stripes(pairs: Pairs, num_stripes: int) -> pa.RecordBatch:
    """Serialize pairs and counts into one row per stripe, as integers of `width` bytes."""
    hashes = arrays.mix64(
        pairs.left.view(np.uint64) * arrays.GOLDEN_GAMMA + pairs.right.view(np.uint64)
    )
    stripe = (hashes % num_stripes).astype(np.min_scalar_type(num_stripes))
    order = np.argsort(stripe, kind="stable")
    stripe = stripe[order]
    min_dtype = np.min_scalar_type(max(column.max() for column in pairs))
    triples = np.column_stack([column.astype(min_dtype)[order] for column in pairs])
    run_starts = np.flatnonzero(arrays.run_start_mask(stripe))
    packed = arrays.strings(
        triples, np.append(run_starts, len(stripe)) * triples[0].nbytes
    )
    return pa.record_batch(
        {
            "stripe": stripe[run_starts].astype(np.int64),
            "width": np.full(len(run_starts), min_dtype.itemsize, dtype=np.int32),
            "pairs": packed.view(pa.binary()),
        }
    )


def _aggregate_stripes(batches: Batches) -> Iterator[Pairs]:
    """Incrementally sum the pair counts of each stripe. Rows must be sorted by stripe."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, stripe_rows in groupby(rows, itemgetter("stripe")):
        parts = (
            Pairs(*np.frombuffer(row["pairs"], f"u{row['width']}").reshape(-1, 3).T)
            for row in stripe_rows
        )
        totals = []
        for chunk in _buffer_parts(parts):
            totals = [merge_pair_counts(totals + chunk)]
        yield from totals
