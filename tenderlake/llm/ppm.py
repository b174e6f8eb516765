"""Byte-level prediction by partial matching (PPM) language model, trained on a full corpus.

Each byte is encoded in the longest context in which it was observed. Every longer context first
emits an escape whose count is its number of distinct successors (method C), and those successors
are excluded from shorter contexts. See Cleary and Witten (1984) and Moffat, "Implementing the PPM
Data Compression Scheme" (1990).

A gram packs a context and the next byte into one integer, with that byte least significant. The
context trie grows with the corpus, so it is sharded by the last two context bytes. All lookups for
a gram then fall in one shard, except for the top two levels, which are replicated to every shard.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from tenderlake.llm import arrays, corpus
from tenderlake.llm.arrays import Batches
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.sources.workspace import materialize, staging

COMMON_GRAMS = 1_000_000
SHARD_GRAMS = 500_000

# Sentinels that never occur in UTF-8: BEFORE pads the initial context and END terminates a text.
BEFORE, END = 0xFE, 0xFF

_LOWERCASE_TABLE = bytes(range(256)).lower()
_COUNT_BATCH_BYTES = 4 << 20
_CACHE_BITS = 20
_VALUE_COUNTS_SCHEMA = "array<struct<value: long, times: long>>"


@dataclass(frozen=True)
class PpmModel:
    """A PPM model stored as the `count` of each training `gram` with `order` bytes of context.

    `counts` is a regular DataFrame and can be saved like any other table.
    """

    counts: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Count the grams in every text after ASCII lowercasing. Rows are not deduplicated.

        Each two-byte context contributes at most 256 ** (`order` - 1) grams to its shard.
        """
        if not 2 <= order <= 6:
            raise ValueError("the order must be from 2 to 6")
        texts = docs.select(corpus.text().alias("text"))
        counts = texts.mapInArrow(partial(_count_grams, order), "gram long, count long")
        return cls(
            materialize(counts.groupBy("gram").agg(F.sum("count").alias("count"))),
            order,
        )

    def score(self, docs: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
        """Compute the code length of each text, including its end marker.

        Returns one row per input row: `doc_id`, `text_hash`, `n_bytes`, `bits` and
        `log10_probability`. For a null or empty text, only the end marker is scored. A model
        trained on no rows assigns eight bits to every byte.

        Code lengths for up to `common_grams` frequent grams are broadcast. The rest are computed
        per shard and joined once per document, so this limit does not affect the results.
        """
        with staging() as stage:
            common = self.price(
                corpus.select_most_frequent(self.counts, common_grams)
            ).toArrow()
            common = docs.sparkSession.sparkContext.broadcast(common.sort_by("gram"))
            schema = f"doc {corpus.DOC_KEY_SCHEMA}, n_bytes long, common double, rare {_VALUE_COUNTS_SCHEMA}"
            scored = corpus.select_keyed_texts(docs).mapInArrow(
                partial(_score_batches, self.order, common), schema
            )
            scored = stage(scored.withColumn("row", monotonically_increasing_id()))
            rare_grams = scored.select("row", inline("rare").alias("gram", "times"))
            code_lengths = stage(self.price(rare_grams.select("gram").distinct()))
            rare_bits = F.sum(col("times") * col("bits")).alias("rest")
            rare_totals = (
                rare_grams.join(code_lengths, "gram").groupBy("row").agg(rare_bits)
            )
            bits = col("common") + coalesce("rest", lit(0.0))
            log_prob = (bits * -math.log10(2)).alias("log10_probability")
            joined = scored.join(rare_totals, "row", "left")
            return materialize(
                joined.select("doc.*", "n_bytes", bits.alias("bits"), log_prob)
            )

    def price(self, grams: DataFrame) -> DataFrame:
        """Return each `gram` with its training `count` and its last byte's code length in `bits`.

        The input grams must be distinct.
        """
        spark, order = grams.sparkSession, self.order
        # Safe to collect: at most 65,536 rows.
        pairs = self.counts.groupBy((col("gram") % 65536).alias("gram"))
        pairs = pairs.agg(F.sum("count").alias("count")).toArrow()
        num_shards = max(shuffle_partitions(spark), self.counts.count() // SHARD_GRAMS)
        shard = pmod(xxhash64(shiftright("gram", 8) % 65536), lit(num_shards)).alias(
            "shard"
        )

        def score_shard(rows: pa.Table) -> pa.Table:
            gram = rows["gram"].to_numpy()
            count = rows["count"].to_numpy()
            pair_counts = pairs["gram"].to_numpy(), pairs["count"].to_numpy()
            trie = ContextTrie(order, (gram[count > 0], count[count > 0]), pair_counts)
            queries = gram[count == 0]
            return pa.table(
                {
                    "gram": queries,
                    "count": trie.count(queries),
                    "bits": trie.bits(queries),
                }
            )

        rows = self.counts.select("gram", "count").union(grams.select("gram", lit(0)))
        sharded = rows.select("*", shard).groupBy("shard")
        return sharded.applyInArrow(score_shard, "gram long, count long, bits double")


def _search_sorted_keys(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted, non-negative `keys`, or -1 if absent."""
    indices = keys.searchsorted(queries)
    found = keys.take(indices, mode="clip") == queries if len(keys) else False
    return np.where(found, indices, -1)


class _Level:
    """Trie nodes and their successors for one context length, stored in sorted arrays.

    Each value array ends in a sentinel 0, so a failed lookup (index -1) returns 0.
    """

    def __init__(
        self,
        length: int,
        grams: np.ndarray,
        counts: np.ndarray,
        parent: "_Level | None",
    ) -> None:
        self.mask = 256 ** (length + 1) - 1
        order = np.argsort(grams & self.mask)
        grams = grams[order] & self.mask
        counts = counts[order]
        run_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(grams)), len(grams)
        )
        self.grams = grams[run_offsets[:-1]]
        counts = arrays.segmented_sum(counts, run_offsets)
        self.counts = np.append(counts, 0)

        context_starts = np.flatnonzero(arrays.run_start_mask(self.grams >> 8))
        node_offsets = np.append(context_starts, [len(counts)] * 2)
        self.contexts = self.grams[context_starts] >> 8
        self.totals = arrays.segmented_sum(counts, node_offsets)
        self.followers = np.diff(node_offsets)
        # A node's successors also occur under its parent, where they are excluded after an escape.
        self.in_parent = arrays.segmented_sum(
            parent.count(self.grams) if parent else counts, node_offsets
        )

    def count(self, grams: np.ndarray) -> np.ndarray:
        return self.counts[_search_sorted_keys(self.grams, grams & self.mask)]

    def node(self, grams: np.ndarray) -> np.ndarray:
        return _search_sorted_keys(self.contexts, (grams & self.mask) >> 8)


class ContextTrie:
    """One trie shard, built from its own gram counts and the corpus-wide byte pair counts."""

    def __init__(
        self,
        order: int,
        shard: tuple[np.ndarray, np.ndarray],
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> None:
        self._levels = [_Level(0, *pairs, None)]
        for length in range(1, order + 1):
            self._levels.append(
                _Level(length, *(shard if length > 1 else pairs), self._levels[-1])
            )

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Return the training count of each gram."""
        return self._levels[-1].count(grams)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each gram's last byte given its context."""
        probability = np.ones(len(grams))
        escaping = np.ones(len(grams), dtype=bool)
        excluded = excluded_count = np.zeros(len(grams), dtype=np.int64)
        for level in reversed(self._levels):
            node = level.node(grams)
            count = level.count(grams)
            escapes = level.followers[node] - excluded
            total = level.totals[node] - excluded_count + escapes
            coded = escaping & (escapes > 0)
            probability[coded] *= (
                np.where(count > 0, count, escapes)[coded] / total[coded]
            )
            escaping &= count == 0
            excluded = level.followers[node]
            excluded_count = level.in_parent[node]
        probability[escaping] /= 256 - excluded[escaping]
        return -np.log2(probability)


def _extract_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte and per end marker, along with each text's offset into them."""
    data, offsets = arrays.flatten_text_bytes(texts, _LOWERCASE_TABLE)
    separator = np.array([END] + [BEFORE] * order, dtype=np.uint8)
    parts = (
        part for text in np.split(data, offsets[1:-1]) for part in (text, separator)
    )
    padded = np.concatenate([separator[1:], *parts])
    ends_in_text = padded[order:] != BEFORE
    grams = arrays.sliding_uint64_view(padded, ">")[:-order][ends_in_text]
    grams = grams.byteswap(inplace=True).view("<u8")
    grams >>= 8 * (7 - order)
    return grams.view(np.int64), offsets + np.arange(len(offsets))


def _count_grams(order: int, batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches, _COUNT_BATCH_BYTES):
        grams, _ = _extract_grams(batch["text"], order)
        grams.sort()
        starts = np.flatnonzero(arrays.run_start_mask(grams))
        yield pa.record_batch(
            {"gram": grams[starts], "count": np.diff(starts, append=len(grams))}
        )


def _slot(grams: np.ndarray) -> np.ndarray:
    return (
        grams.view(np.uint64) * np.uint64(arrays.GOLDEN_GAMMA) >> 64 - _CACHE_BITS
    ).view(np.int64)


def _score_batches(order: int, common: Broadcast, batches: Batches) -> Batches:
    """Sum the code lengths of each text's broadcast grams and count its remaining grams.

    Each hash slot caches its most frequent gram. Cache misses fall back to binary search.
    """
    common_grams, counts, code_lengths = (
        column.to_numpy() for column in common.value.columns
    )
    count_order = np.argsort(counts)
    slot_to_index = np.full(1 << _CACHE_BITS, -1)
    slot_to_index[_slot(common_grams[count_order])] = count_order
    code_lengths = np.append(code_lengths, 0)
    slot_grams = np.append(common_grams, -1)[slot_to_index]
    slot_bits = code_lengths[slot_to_index]
    for batch in arrays.split_batches(batches):
        grams, offsets = _extract_grams(batch["text"], order)
        slots = _slot(grams)
        bits = slot_bits.take(slots)
        misses = np.flatnonzero(slot_grams.take(slots) != grams)
        indices = _search_sorted_keys(common_grams, grams[misses])
        bits[misses], rare_positions = code_lengths[indices], misses[indices < 0]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_bytes": np.diff(offsets) - 1,
                "common": arrays.segmented_sum(bits, offsets),
                "rare": arrays.segmented_value_counts(
                    rare_positions.searchsorted(offsets),
                    pa.array(grams[rare_positions]),
                ),
            }
        )
