"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tenderlake.llm import arrays

CACHED_PIECES = 500_000
_CACHED_PIECE_LENGTH = 32
_CACHE_BYTES = 16 << 20

# Limit the input per call: `tokenizers` output uses many times the memory of the input text.
_BYTES_PER_CALL = 1 << 16

# ASCII whitespace and separators, plus the UTF-8 lead bytes of all other whitespace.
_MAY_START_SPACE = arrays.WHITE_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_PUNCTUATION = b".,;:!?"
_SPACE, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8


def _byte_classes(config: dict) -> bytes:
    """Build the byte class lookup table used to split texts at guaranteed token boundaries.

    The byte-level pre-tokenizer always splits before the last whitespace preceding a visible
    character, and between a letter and punctuation. Texts are not pre-split for other tokenizers.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    reserved_bytes = "".join(token["content"] for token in added_tokens).encode()
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        config.get("normalizer")
        or not is_supported
        or is_context_sensitive
        or set(reserved_bytes) & set(arrays.WHITE_SPACE)
    ):
        return bytes(256)
    ambiguous_bytes = _MAY_START_SPACE + bytes(
        token["content"].encode()[0] for token in added_tokens
    )
    return bytes(
        _SPACE * (byte in arrays.WHITE_SPACE)
        | _VISIBLE * (byte not in ambiguous_bytes)
        | _LETTER * (byte in _LETTERS)
        | _MARK * (byte in _PUNCTUATION and byte not in reserved_bytes)
        for byte in range(256)
    )


def _sampled_hashes(pieces: pa.Array) -> np.ndarray:
    """Hash each non-empty piece using its size and its first, middle and last eight bytes."""
    data, offsets = arrays.flatten_text_bytes(pieces)
    uint64_view = arrays.sliding_uint64_view(data, "<")
    sizes = np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    hashes = sizes.astype(np.uint64)
    last_offset = np.maximum(sizes - 8, 0)
    for sample_offset in (0, last_offset // 2, last_offset):
        hashes = arrays.mix64(
            hashes ^ (uint64_view[offsets[:-1] + sample_offset] << excess_bits)
        )
    return hashes


class _PieceCache:
    """Non-evicting token id cache for short pieces, backed by flat arrays far smaller than a dict.

    Pieces are looked up by hash and then compared in full, so hash collisions only affect
    performance. The sorted hashes end with a sentinel for entry 0, which is empty and never matches.
    """

    def __init__(self) -> None:
        self._pieces = pa.array([""])
        self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def find(self, pieces: pa.Array) -> pa.Array:
        """Return the cached token ids for each piece, or null on a cache miss."""
        hashes = _sampled_hashes(pieces)
        sort_order = hashes.argsort()
        entries = np.empty(len(pieces), np.int32)
        entries[sort_order] = self._entries[
            self._hashes.searchsorted(hashes[sort_order])
        ]
        is_cached = pc.equal(self._pieces.take(entries), pieces)
        return self._ids.take(pc.if_else(is_cached, entries, None))

    def add(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache short pieces whose hash is not already present, up to the entry and byte limits."""
        if len(self._pieces) > CACHED_PIECES:
            return
        short_indices = np.flatnonzero(
            pc.utf8_length(pieces).to_numpy() <= _CACHED_PIECE_LENGTH
        )
        hashes, first_indices = np.unique(
            _sampled_hashes(pieces)[short_indices], return_index=True
        )
        pieces = pieces.take(short_indices[first_indices])
        ids = ids.take(short_indices[first_indices])
        positions = self._hashes.searchsorted(hashes)
        new_indices = np.flatnonzero(self._hashes[positions] != hashes)
        sizes = pc.add(pc.binary_length(pieces), pc.binary_length(ids)).to_numpy()
        free_bytes = _CACHE_BYTES - self._pieces.nbytes - self._ids.nbytes
        new_indices = new_indices[sizes[new_indices].cumsum() <= free_bytes][
            : CACHED_PIECES + 1 - len(self._pieces)
        ]
        if len(new_indices):
            entries = len(self._pieces) + np.arange(len(new_indices))
            self._hashes = np.insert(
                self._hashes, positions[new_indices], hashes[new_indices]
            )
            self._entries = np.insert(self._entries, positions[new_indices], entries)
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(new_indices)])
            self._ids = pa.concat_arrays([self._ids, ids.take(new_indices)])


@dataclass(frozen=True)
class Encoder:
    """Tokenizer wrapper for Spark tasks. Produces the same ids as encoding each text individually.

    `shared` holds the tokenizer and a cache of at most `CACHED_PIECES` pieces. Python workers reuse
    broadcast values across tasks, so each worker loads the tokenizer and fills the cache only once.
    """

    shared: Broadcast
    byte_classes: bytes
    id_type: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, special_as_text: bool = False
    ) -> "Encoder":
        """Load and broadcast a `tokenizers` file, which only needs to exist on the driver.

        If `special_as_text` is set, special token strings in the input are encoded as plain text.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        broadcast = spark.sparkContext.broadcast((tokenizer, special_as_text, {}))
        return cls(broadcast, _byte_classes(json.loads(tokenizer.to_str())), id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        data, text_offsets = arrays.flatten_text_bytes(texts)
        classes, _ = arrays.flatten_text_bytes(texts, self.byte_classes)
        boundaries = np.zeros(len(data) + 1, dtype=bool)
        boundaries[:-2] = (classes[:-1] & _SPACE > 0) & (classes[1:] & _VISIBLE > 0)
        # Do not split trailing whitespace based on the first character of the next text.
        boundaries[text_offsets[1:] - 1] = False
        boundaries[1:-1] |= (classes[:-1] & _LETTER > 0) & (classes[1:] & _MARK > 0)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = arrays.strings(data, boundaries).dictionary_encode()
        encoded = self._look_up(pieces.dictionary).cast(pa.large_binary())
        ids, piece_offsets = arrays.flatten_text_bytes(encoded.take(pieces.indices))
        offsets = (
            piece_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.id_type.itemsize
        )
        return ids.view(self.id_type), offsets

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        # A task has one core, but `tokenizers` would start a thread per machine core, each with
        # its own memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, special_as_text, worker_state = self.shared.value
        tokenizer.encode_special_tokens = special_as_text
        if not worker_state:
            worker_state["cache"] = _PieceCache()
        cached_ids = worker_state["cache"].find(distinct_pieces)
        if not cached_ids.null_count:
            return cached_ids
        misses = distinct_pieces.filter(cached_ids.is_null())
        chunks = arrays.slice_texts_by_bytes(misses, _BYTES_PER_CALL)
        encoded = pa.concat_arrays(
            [self._encode_each(tokenizer, misses[chunk]) for chunk in chunks]
        )
        worker_state["cache"].add(misses, encoded)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), encoded)

    def _encode_each(self, tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        token_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        byte_offsets = (
            arrays.sizes_to_offsets(list(map(len, token_ids))) * self.id_type.itemsize
        )
        packed = np.fromiter(chain.from_iterable(token_ids), self.id_type)
        return arrays.strings(packed, byte_offsets).view(pa.binary())
