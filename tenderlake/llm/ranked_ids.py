"""Encode a corpus as blocks of ids, where each id is the frequency rank of a word or phrase.

A block stores a few megabytes of complete texts as one sequence. `GAP` separates text segments and
replaces rare entries, and no phrase crosses it. Two adjacent k-word phrases overlap in all but one
word, so their id pair identifies the (k + 1)-word phrase they form. Re-encoding a block by its
frequent pairs therefore produces a block in the same format for longer phrases.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tenderlake.llm import arrays
from tenderlake.llm.arrays import Batches, TokenizedTexts
from tenderlake.llm.pair_tiles import Pairs
from tenderlake.operators.slices import with_rank

GAP = -1

# Segment delimiters. Within a segment, words are separated by spaces and tabs.
PIECE_ENDS = b".,;:!?\n\v\f\r"

_ENDS_PIECE = bytes(code in PIECE_ENDS for code in range(256))
_BLOCK_BYTES = 2 << 20
_BROADCAST_TERM_BYTES = 64
_PAIR_BITS = 31

Block = dict[str, pa.Scalar]


@dataclass(frozen=True)
class EntryAccessor:
    """Defines how to extract a block's entries and replace them with ranked ids.

    `keys` is the key schema. `read` returns the entry keys and a function that builds the new
    sequence from their ids. `label` maps each key to a scalar lookup value, and is collision-free
    for keys that satisfy the SQL predicate `fits`.
    """

    keys: str
    read: Callable[[Block], tuple[pa.Table, Callable[[np.ndarray], np.ndarray]]]
    label: Callable[[pa.Table], np.ndarray]
    fits: str


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Dictionary-encode `group` and `text` rows into blocks of `terms`, `counts` and `sequence`.

    A term is a group and a lowercased word, joined by a space. The sequence holds indices into the
    block's own terms.
    """

    def encode(batches: Batches) -> Batches:
        return map(_encode_word_block, arrays.split_batches(batches, _BLOCK_BYTES))

    blocks = docs.mapInArrow(
        encode, "terms array<string>, counts array<bigint>, sequence binary"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def ranked(counts: DataFrame, *keys: str) -> DataFrame:
    """Assign each row a zero-based `id` in descending `count` order."""
    sort_cols = {"rarity": -col("count"), "draw": xxhash64(*keys)}
    ranked_counts = with_rank(counts.withColumns(sort_cols), list(sort_cols), "id")
    return ranked_counts.withColumn("id", col("id") - 1).drop(*sort_cols)


def neighbours(batches: Batches) -> Iterator[Pairs]:
    """Yield all occurrences of adjacent id pairs, one block at a time."""
    for block in _iter_blocks(batches):
        sequence = _unpack_sequence(block["sequence"])
        positions = _find_pair_positions(sequence)
        yield Pairs(
            sequence[positions],
            sequence[positions + 1],
            np.ones(len(positions), dtype=np.int8),
        )


def assign_ranked_ids(
    blocks: DataFrame, accessor: EntryAccessor, ranking: DataFrame, max_broadcast: int
) -> DataFrame:
    """Replace each block entry with its `id` in `ranking`, or with `GAP` if it has none.

    Up to `max_broadcast` top-ranked ids are broadcast. Any remaining ids are looked up with a
    join. Those entries are all infrequent, so the join has no hot keys.
    """
    in_head = (col("id") < max_broadcast) & expr(accessor.fits)
    head = ranking.where(in_head).drop("count").toArrow()
    broadcast_lookup = blocks.sparkSession.sparkContext.broadcast(
        (pd.Index(accessor.label(head)), np.append(head["id"].to_numpy(), GAP))
    )

    def lookup_broadcast_ids(keys: pa.Table) -> np.ndarray:
        index, ids = broadcast_lookup.value
        return ids[index.get_indexer(accessor.label(keys))]

    def find_unmatched_entries(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            keys, _ = accessor.read(block)
            misses = np.flatnonzero(lookup_broadcast_ids(keys) == GAP)
            unmatched = keys.take(misses).append_column("entry", [misses])
            block_ids = pa.repeat(block["block"], len(misses))
            yield from unmatched.append_column("block", block_ids).to_batches()

    def encode_blocks(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            keys, build_sequence = accessor.read(block)
            ids = lookup_broadcast_ids(keys)
            if "answers" in block and block["answers"].is_valid:
                indices, tail_ids = (
                    field.to_numpy() for field in block["answers"].values.flatten()
                )
                ids[indices] = tail_ids
            sequence = _pack_sequence(_drop_isolated_ids(build_sequence(ids)))
            yield pa.record_batch(
                {"block": pa.repeat(block["block"], 1), "sequence": [sequence]}
            )

    tail = ranking.where(~in_head)
    if not tail.isEmpty():
        unmatched = blocks.mapInArrow(
            find_unmatched_entries, f"{accessor.keys}, entry bigint, block bigint"
        )
        tail_matches = unmatched.join(tail, unmatched.drop("entry", "block").columns)
        matches_by_block = tail_matches.groupBy("block").agg(
            collect_list(struct("entry", "id")).alias("answers")
        )
        blocks = blocks.join(matches_by_block, "block", "left")
    return blocks.mapInArrow(encode_blocks, "block bigint, sequence binary")


def _encode_word_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"], b" \t" + PIECE_ENDS, lower_case=True)
    encoded_words = words.strings().dictionary_encode()
    groups = batch["group"].dictionary_encode()
    group_ids = np.repeat(groups.indices.to_numpy().astype(np.int64), words.per_text)
    term_keys = pa.array(
        group_ids << _PAIR_BITS | encoded_words.indices.to_numpy()
    ).dictionary_encode()
    group_ids, word_ids = np.divmod(term_keys.dictionary.to_numpy(), 1 << _PAIR_BITS)
    terms = pc.binary_join_element_wise(
        groups.dictionary.take(group_ids), encoded_words.dictionary.take(word_ids), " "
    )
    term_ids = term_keys.indices.to_numpy()

    is_boundary = np.zeros(len(words) + 1, dtype=bool)
    segment_ends = np.flatnonzero(
        arrays.flatten_text_bytes(batch["text"], _ENDS_PIECE)[0].view(bool)
    )
    is_boundary[words.starts.searchsorted(segment_ends)] = True
    is_boundary[words.offsets] = True
    list_offsets = np.array([0, len(terms)])
    return pa.record_batch(
        {
            "terms": arrays.to_list_array(list_offsets, terms),
            "counts": arrays.to_list_array(list_offsets, np.bincount(term_ids)),
            "sequence": [
                _pack_sequence(np.insert(term_ids, np.flatnonzero(is_boundary), GAP))
            ],
        }
    )


def _iter_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def _pack_sequence(sequence: np.ndarray) -> bytes:
    """Serialize the sequence using the smallest signed integer dtype that fits."""
    packed = io.BytesIO()
    np.save(
        packed, sequence.astype(np.min_scalar_type(GAP - int(sequence.max(initial=0))))
    )
    return packed.getvalue()


def _unpack_sequence(packed: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(packed.as_buffer()))


def _find_pair_positions(sequence: np.ndarray) -> np.ndarray:
    return np.flatnonzero((sequence[:-1] != GAP) & (sequence[1:] != GAP))


def _drop_isolated_ids(sequence: np.ndarray) -> np.ndarray:
    """Keep only runs of two or more ids, and one gap after each run."""
    has_id = np.pad(sequence != GAP, (2, 1))
    two_before = has_id[:-3]
    before = has_id[1:-2]
    current = has_id[2:-1]
    after = has_id[3:]
    return sequence[current & (before | after) | two_before & before]


def _read_terms(block: Block) -> tuple[pa.Table, Callable[[np.ndarray], np.ndarray]]:
    def build_sequence(ids: np.ndarray) -> np.ndarray:
        return np.append(ids, GAP)[_unpack_sequence(block["sequence"])]

    return pa.table({"term": block["terms"].values}), build_sequence


def _read_pairs(block: Block) -> tuple[pa.Table, Callable[[np.ndarray], np.ndarray]]:
    sequence = _unpack_sequence(block["sequence"]).astype(np.int64)
    positions = _find_pair_positions(sequence)

    def build_sequence(ids: np.ndarray) -> np.ndarray:
        pair_sequence = np.full(len(sequence), GAP)
        pair_sequence[positions] = ids
        return pair_sequence

    return (
        pa.table({"left": sequence[positions], "right": sequence[positions + 1]}),
        build_sequence,
    )


def _hash_pair_keys(keys: pa.Table) -> np.ndarray:
    left, right = (
        keys[side].to_numpy().clip(max=2**_PAIR_BITS - 1) for side in ("left", "right")
    )
    return arrays.mix64((left << _PAIR_BITS | right).view(np.uint64))


TERMS = EntryAccessor(
    "term string",
    _read_terms,
    lambda keys: keys["term"].to_numpy(),
    f"octet_length(term) <= {_BROADCAST_TERM_BYTES}",
)
PAIRS = EntryAccessor(
    "left bigint, right bigint",
    _read_pairs,
    _hash_pair_keys,
    f"greatest(`left`, `right`) < {2**_PAIR_BITS - 1}",
)
