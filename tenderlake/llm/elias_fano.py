"""Elias-Fano encoding of sorted integers: near-optimal space with constant-time random access.

Encoding n values up to U takes about 2 + log2(U / n) bits per value. The low bits of each value are
stored verbatim. The high part of value i is the number of zeros before the i-th set bit in a bit
vector, which is located with a select index. See Vigna, "Quasi-Succinct Indices" (2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256
MAX_VALUES = 2**30

_HEADER_FORMAT = "<IIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ONE = np.uint64(1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with a padding word so that two-word reads stay in bounds."""
    words = np.zeros(len(bits) // 64 + 2, dtype="<u8")
    words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
    return words


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    `samples` holds the position of every `SELECT_STEP`-th set bit in `high`.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, dtype=np.int64)
        if (
            not 0 < len(values) <= MAX_VALUES
            or values[0] < 0
            or (np.diff(values) < 0).any()
        ):
            raise ValueError(f"expected 1 to {MAX_VALUES} ascending values from 0 up")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        low = np.empty((len(values), low_bits), dtype=bool)
        for bit in range(low_bits):
            low[:, bit] = values >> bit & 1
        set_positions = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(set_positions[-1] + 1, dtype=bool)
        high[set_positions] = True
        samples = set_positions[::SELECT_STEP].astype("<u4")
        return cls(
            len(values), low_bits, _pack_bits(low.ravel()), _pack_bits(high), samples
        )

    def to_bytes(self) -> bytes:
        """Serialize as four 32-bit sizes, then low words, high words and samples, little-endian."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_bits, len(self.low), len(self.high)
        )
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of `to_bytes` without decoding or copying the values."""
        count, low_bits, low_words, high_words = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        words = np.frombuffer(data, "<u8", low_words + high_words, _HEADER_BYTES)
        samples = np.frombuffer(data, "<u4", offset=_HEADER_BYTES + words.nbytes)
        return cls(count, low_bits, words[:low_words], words[low_words:], samples)

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, dtype=np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are only {self.count} values")
        return (self._position_of_one(indices) - indices) << self.low_bits | self._low(
            indices
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod((indices * self.low_bits).astype(np.uint64), 64)
        combined = self.low[word_idx] >> shift | self.low[word_idx + 1] << _ONE << (
            63 - shift
        )
        return (combined & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        """Locate set bits by rank: popcount words from a sample, then binary search in the word."""
        sample_idx, remaining = np.divmod(ranks, SELECT_STEP)
        word_idx, shift = np.divmod(self.samples[sample_idx].astype(np.uint64), 64)
        word = self.high[word_idx] >> shift << shift
        while (advance := remaining >= np.bitwise_count(word)).any():
            remaining = remaining - np.bitwise_count(word) * advance
            word_idx = word_idx + advance
            word = np.where(advance, self.high[word_idx], word)
        bit_offset = np.zeros_like(word_idx)
        for width in np.uint64([32, 16, 8, 4, 2, 1]):
            popcount = np.bitwise_count(word >> bit_offset & (_ONE << width) - _ONE)
            advance = remaining >= popcount
            remaining = remaining - popcount * advance
            bit_offset = bit_offset + width * advance
        return (word_idx * 64 + bit_offset).astype(np.int64)
