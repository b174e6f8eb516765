"""Hamming-distance similarity join on signatures, using multi-index hashing.

Each signature is split into chunks. If two signatures differ in at most `radius` symbols, then by
the pigeonhole principle they differ in at most `errors` symbols of some chunk. A probe is a chunk
with one combination of `errors` symbols masked out, so the two match on at least one probe, and an
equi-join on all probes has no false negatives. See Norouzi, Punjani and Fleet, "Fast Exact Search
in Hamming Space with Multi-Index Hashing" (2014).
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sign,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderlake.llm import arrays
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.sources.workspace import StageFn

TILE_ROWS = 1024
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MultiIndex:
    """Index for joining signatures that differ in at most `radius` symbols.

    A signature has `symbols` symbols of `bits` bits each. It is stored as an array of 64-bit words,
    with one bit plane per symbol bit.
    """

    symbols: int
    bits: int
    radius: int
    errors: int = 1

    def __post_init__(self) -> None:
        if self.symbols // self._chunks <= self.errors:
            raise ValueError("the radius is too wide for signatures of this length")

    @property
    def _chunks(self) -> int:
        return self.radius // (self.errors + 1) + 1

    @property
    def _words(self) -> int:
        return (self.symbols + 63) // 64

    def _pack_bits(self, flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((*flags.shape[:-1], 64 * self._words), dtype=bool)
        padded[..., : self.symbols] = flags
        return np.packbits(padded, axis=-1, bitorder="little").view("<i8")

    def pack(self, symbols: np.ndarray) -> pa.ListArray:
        """Pack a matrix with one signature per row, keeping each symbol's lowest `bits` bits."""
        planes = self._pack_bits(
            np.stack([symbols >> bit & 1 for bit in range(self.bits)], axis=1)
        )
        return arrays.to_list_array(
            np.arange(len(symbols) + 1) * self.bits * self._words, planes.ravel()
        )

    @cached_property
    def probes(self) -> np.ndarray:
        """One bit mask per probe, selecting the symbols that must match."""
        masks = []
        for chunk in np.array_split(np.arange(self.symbols), self._chunks):
            for positions in combinations(chunk, len(chunk) - self.errors):
                masks.append(np.isin(np.arange(self.symbols), positions))
        return self._pack_bits(np.array(masks))

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two signatures, in symbols."""

        def count_mismatches(word_idx: int) -> Column:
            indices = range(word_idx, self.bits * self._words, self._words)
            plane_diffs = (left[idx].bitwiseXOR(right[idx]) for idx in indices)
            return bit_count(reduce(lambda acc, diff: acc.bitwiseOR(diff), plane_diffs))

        return reduce(operator.add, map(count_mismatches, range(self._words)))

    def buckets(self, signatures_df: DataFrame, stage: StageFn) -> DataFrame:
        """Hash each (`node`, `signature`) row into one bucket per probe.

        Returns (`bucket`, `node`, `size`) rows for buckets with more than one member.
        """
        probes = self.probes.tolist()
        masks = ", ".join(
            f"array({', '.join(f'{word}L' for word in mask)})" for mask in probes
        )
        masked_words = [
            col("signature")[idx].bitwiseAND(col("mask")[idx % self._words])
            for idx in range(self.bits * self._words)
        ]
        probe_hash = shiftrightunsigned(
            xxhash64(*masked_words), len(probes).bit_length() + 1
        )
        keys_df = (
            signatures_df.select("node", "signature")
            .repartition(shuffle_partitions(signatures_df.sparkSession), "node")
            .select("*", posexplode(expr(f"array({masks})")).alias("probe", "mask"))
            .select((probe_hash * len(probes) + col("probe")).alias("bucket"), "node")
        )
        sizes_df = keys_df.groupBy("bucket").agg(count("*").alias("size"))
        return stage(
            keys_df.join(
                stage(sizes_df.filter(col("size") > 1)).hint("shuffle_hash"), "bucket"
            )
        )

    def tiles(
        self,
        buckets_df: DataFrame,
        signatures_df: DataFrame,
        stage: StageFn,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Partition `signatures_df` (`node`, `signature`, `group`) into tiles for `close_rows`.

        Pairs within a group are not needed, so a bucket's largest group is compared only with the
        rest of the bucket. Both parts are salted into blocks of about `tile_rows` rows, and each
        `tile` holds one or two blocks.
        """
        members_df = stage(
            buckets_df.join(signatures_df.select("node", "group"), "node")
        )
        multi_group_df = (
            members_df.groupBy("bucket", "size", "group")
            .count()
            .groupBy("bucket", "size")
            .agg(
                max_by("group", "count").alias("main"),
                F.max("count").alias("main_size"),
            )
            .filter(col("main_size") < col("size"))
        )
        members_df = members_df.join(stage(multi_group_df.drop("size")), "bucket")
        members_df = members_df.join(signatures_df.drop("group"), "node")
        return repartition_by_tile(
            members_df.select(
                *signatures_df.columns, "bucket", inline(_assign_tiles(tile_rows))
            )
        )

    def close_rows(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of cross-group pairs whose signatures are within the radius.

        The batch must contain complete tiles. Rows with `side` 0 are compared with each other, and
        side -1 with side 1. If the batch has a `bucket` column, pairs are deduplicated by emitting
        each one only from the bucket of its first matching probe.
        """
        words = batch["signature"].flatten().to_numpy().view(np.uint64)
        planes = (
            words.reshape(len(batch), self.bits, self._words).transpose(1, 2, 0).copy()
        )
        groups = batch["group"].to_numpy()
        starts, counts = _get_comparison_ranges(
            batch["tile"].to_numpy(), batch["side"].to_numpy()
        )
        for row_slice in arrays.slice_by_size(counts, _PAIR_BATCH_SIZE):
            left = row_slice.start + arrays.owners(counts[row_slice])
            right = arrays.concat_ranges(starts[row_slice], counts[row_slice])
            diff_bits = np.zeros((self._words, len(left)), dtype=np.uint64)
            for plane in planes:
                diff_bits |= plane.take(left, axis=1) ^ plane.take(right, axis=1)
            matches = np.bitwise_count(diff_bits).sum(axis=0) <= self.radius
            matches = np.flatnonzero(matches & (groups[left] != groups[right]))
            if "bucket" in batch.schema.names:
                bucket_probe = batch["bucket"].to_numpy()[left[matches]] % len(
                    self.probes
                )
                matches = matches[
                    self._first_agreeing(diff_bits[:, matches]) == bucket_probe
                ]
            yield left[matches], right[matches]

    def _first_agreeing(self, diff_bits: np.ndarray) -> np.ndarray:
        probe_matches = np.ones((diff_bits.shape[1], len(self.probes)), dtype=bool)
        for word, masks in zip(diff_bits.astype(np.int64), self.probes.T):
            probe_matches &= word[:, None] & masks == 0
        return probe_matches.argmax(axis=1)


def repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by `tile` and sort each partition by `tile` and `side`."""
    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), "tile")
    return partitioned_df.sortWithinPartitions("tile", "side")


def _assign_tiles(tile_rows: int) -> Column:
    """Return a bucket member's tiles (block pairs). `side` is 0 for a block paired with itself."""
    num_other_blocks = ceil((col("size") - col("main_size")) / tile_rows)
    num_main_blocks = ceil(col("main_size") / tile_rows)
    in_main = col("group") == col("main")
    salt = xxhash64("node")
    own_block = when(in_main, num_other_blocks + pmod(salt, num_main_blocks)).otherwise(
        pmod(salt, num_other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_main, num_other_blocks).otherwise(num_other_blocks + num_main_blocks)
        - 1,
    )

    def build_tile(paired_block: Column) -> Column:
        tile_id = xxhash64(
            "bucket", least(own_block, paired_block), greatest(own_block, paired_block)
        )
        return struct(
            tile_id.alias("tile"),
            sign(own_block - paired_block).cast("int").alias("side"),
        )

    return transform(paired_blocks, build_tile)


def _get_comparison_ranges(
    tiles: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the row range that each row is compared with.

    Rows must be sorted by tile and side.
    """

    def get_run_ends(is_run_start: np.ndarray) -> np.ndarray:
        boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        return np.repeat(boundaries[1:], np.diff(boundaries))

    is_tile_start = arrays.run_start_mask(tiles)
    next_side_starts = get_run_ends(is_tile_start | arrays.run_start_mask(sides))
    starts = np.where(sides == 0, np.arange(len(tiles)) + 1, next_side_starts)
    return starts, get_run_ends(is_tile_start) - starts
