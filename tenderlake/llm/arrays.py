"""Columns of text as NumPy arrays, for the work that tasks do on Arrow batches."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")
SLICE_BYTES = 1 << 20

# An odd multiplier (2**64 over the golden ratio) and the two of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_ROW_BYTES = 64
_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def release_memory() -> None:
    """Hand freed memory back to the system. Allocators keep it, and the process lives on."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last ends."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """For pieces of these sizes laid end to end, the piece that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), dtype=bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece, 0 for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), dtype=np.result_type(values, np.int64))
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive stretches of pieces, each within `limit` but for its last piece."""
    firsts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(sizes)])
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values as one list per piece."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segmented_value_counts(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """For each piece, a list of its distinct values: each `value` and how many `times` it comes."""
    encoded = values.dictionary_encode()
    keys = owners(np.diff(offsets)) << 32 | encoded.indices.to_numpy()
    keys, times = np.unique(keys, return_counts=True)
    fields = [encoded.dictionary.take(keys % 2**32), times]
    entries = pa.StructArray.from_arrays(fields, ["value", "times"])
    return to_list_array(keys.searchsorted(np.arange(len(offsets)) << 32), entries)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """UTF-8 bytes as one string per piece."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def flatten_text_bytes(
    texts: pa.Array, translation: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, optionally translated, and each text's offset."""
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = memoryview(data or b"")[offsets[0] : offsets[-1]]
    if translation:
        data = bytes(data).translate(translation)
    return np.frombuffer(data, np.uint8), offsets - offsets[0]


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """A view of the eight bytes from each position on as an integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Stretches of whole texts of about `limit` bytes, which bound a task's working memory."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """The batches cut down to about `limit` bytes of `text`."""
    for batch in batches:
        for portion in slice_texts_by_bytes(batch["text"], limit):
            yield batch[portion]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Recut batches that are sorted by an integer key, so that no key is in two of them."""
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        last_group = np.flatnonzero(run_start_mask(held[key].to_numpy()))[-1]
        if last_group:
            yield held[:last_group]
            held = held[last_group:]
    if held is not None:
        yield held


class TokenizedTexts:
    """The words of a column of texts, numbered through. A word is a run without separators.

    Text `i` has the words from `offsets[i]` up to `offsets[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower_case: bool = False
    ) -> None:
        translation = bytes.maketrans(separators, b" " * len(separators))
        self.data, edges = flatten_text_bytes(
            texts, translation.lower() if lower_case else translation
        )
        self._inside = self.data != SPACE
        joined = np.zeros(len(self.data) + 1, dtype=bool)
        joined[1:-1] = self._inside[1:] & self._inside[:-1]
        joined[edges] = False
        self.starts = np.flatnonzero(self._inside > joined[:-1])
        self.sizes = np.flatnonzero(self._inside > joined[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, edges)
        self.per_text = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.StringArray:
        """All the words."""
        return strings(self.data[self._inside], sizes_to_offsets(self.sizes))

    def spans(self, firsts: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """The words of each span, given by its first word and its number of words."""
        chosen = concat_ranges(firsts, counts)
        sizes = self.sizes[chosen]
        words = strings(
            self.data[concat_ranges(self.starts[chosen], sizes)],
            sizes_to_offsets(sizes),
        )
        return to_list_array(sizes_to_offsets(counts), words)

    def span_hashes(self, firsts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """A 64-bit hash of each span's word sequence, in constant time per span."""
        sums, inverse_powers = self._prefix_hashes
        return mix64((sums[firsts + counts] - sums[firsts]) * inverse_powers[firsts])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every `width` consecutive words of a text, and how many per text."""
        counts = np.maximum(self.per_text - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self) + 1, base, dtype=np.uint64))
            for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 2**64))
        )
        sums = np.zeros(len(self) + 1, dtype=np.uint64)
        np.cumsum(self._word_hashes() * powers[:-1], out=sums[1:])
        return sums, inverse_powers

    def _word_hashes(self) -> np.ndarray:
        """All words take in eight bytes at a time together. The few long ones go one by one."""
        loads = sliding_uint64_view(self.data, "<")
        hashes = mix64(self.sizes.astype(np.uint64))
        hashes = mix64(
            hashes ^ (loads[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)])
        )
        longer = np.flatnonzero(self.sizes > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = self.sizes[longer] - done
            piece = (
                loads[self.starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ piece)
            longer = longer[left > 8]
        for word in longer:
            start = self.starts[word]
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.sizes[word]]
            )
        return hashes
