"""Gap-weighted subsequence kernel for words, and its Nystrom approximation.

Word similarity is based on shared three-byte subsequences, including start and end markers.
Each occurrence is weighted by `DECAY` raised to the number of skipped bytes, so inserting a
character only slightly lowers the similarity. See Lodhi et al., "Text Classification using String
Kernels" (2002), and Williams and Seeger, "Using the Nystrom Method to Speed Up Kernel Machines"
(2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenderlake.llm import arrays

DECAY = 0.5
SPAN_BYTES = 20

_START, _END = 0xFE, 0xFF
_MAX_CELLS_PER_BATCH = 1 << 17


def split_into_spans(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words at character boundaries into half-overlapping spans of at most `SPAN_BYTES`.

    Returns the spans in word order and the span count per word. A short word yields a single span.
    """
    data, offsets = arrays.flatten_text_bytes(words)
    sizes, stride = np.diff(offsets), SPAN_BYTES // 2
    excess = np.maximum(sizes - SPAN_BYTES, 0)
    counts = -(-excess // stride) + 1
    word_indices = arrays.owners(counts)
    span_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
    starts = offsets[word_indices] + np.minimum(
        span_indices * stride, excess[word_indices]
    )
    ends = starts + (sizes - excess)[word_indices]
    is_continuation_byte = np.append(data >> 6 == 2, False)
    for _ in range(3):
        starts += is_continuation_byte[starts]
        ends -= is_continuation_byte[ends]
    span_data = data[arrays.concat_ranges(starts, ends - starts)]
    return arrays.strings(span_data, arrays.sizes_to_offsets(ends - starts)), counts


def _group_by_length(spans: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the span indices and byte matrix for each batch of equal-length spans.

    Each matrix column holds one span, including its start and end markers.
    """
    data, offsets = arrays.flatten_text_bytes(spans)
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        group_indices = np.flatnonzero(lengths == length)
        for indices in np.array_split(
            group_indices,
            len(group_indices) * (length + 2) ** 2 // _MAX_CELLS_PER_BATCH + 1,
        ):
            byte_matrix = np.empty((length + 2, len(indices)), dtype=np.uint8)
            byte_matrix[0], byte_matrix[-1] = _START, _END
            byte_matrix[1:-1] = data[offsets[indices] + np.arange(length)[:, None]]
            yield indices, byte_matrix


def _gap_weights(length: int) -> np.ndarray:
    """Return the matrix of gap decay weights from each position to each later position."""
    gaps = np.arange(length) - np.arange(length)[:, None] - 1
    return np.where(gaps >= 0, DECAY ** np.abs(gaps), 0).astype(np.float32)


def _compute_kernel_norms(byte_matrix: np.ndarray) -> np.ndarray:
    """Return the square root of each span's self-kernel, summed over matching middle bytes."""
    length = len(byte_matrix)
    matches = (byte_matrix[:, None] == byte_matrix[None]).astype(np.float32)
    prefix_weights, suffix_weights = (
        gap_weights @ (gap_weights @ matches.reshape(length, -1)).reshape(matches.shape)
        for gap_weights in (_gap_weights(length).T, _gap_weights(length))
    )
    return np.sqrt(
        np.maximum((matches * prefix_weights * suffix_weights).sum(axis=(0, 1)), 1)
    )


def _enumerate_subsequences(
    byte_matrix: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and gap weights of all three-byte subsequences in each span."""
    gap_weights = _gap_weights(len(byte_matrix))
    weights = gap_weights[:, :, None] * gap_weights[None]
    first, second, third = weights.nonzero()
    codes = alphabet[byte_matrix]
    alphabet_size = int(alphabet.max()) + 1
    subseq_ids = (
        (codes * alphabet_size**2)[first]
        + (codes * alphabet_size)[second]
        + codes[third]
    )
    return subseq_ids, weights[first, second, third]


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of normalised landmark kernels, precomputed as one weight per subsequence.

    The cost of scoring a word is independent of the number of landmarks. Bytes absent from all
    landmarks map to code 0 in `alphabet`, which limits `weights` to 256 ** 3 entries and about
    1 MB in practice.
    """

    alphabet: np.ndarray
    weights: np.ndarray

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return the kernel sum for each word, taking the maximum over spans for long words."""
        spans, counts = split_into_spans(words)
        sums = np.empty(len(spans), dtype=np.float32)
        for indices, byte_matrix in _group_by_length(spans):
            subseq_ids, weights = _enumerate_subsequences(byte_matrix, self.alphabet)
            sums[indices] = (
                weights
                @ self.weights.take(subseq_ids)
                / _compute_kernel_norms(byte_matrix)
            )
        return np.maximum.reduceat(sums, arrays.sizes_to_offsets(counts)[:-1])


class Nystrom:
    """A feature map whose inner products give the normalised kernel projected onto landmark words.

    Words are not split and the cost is cubic in their length, so call `split_into_spans` first.
    """

    def __init__(self, landmarks: pa.Array) -> None:
        used_bytes = np.union1d(arrays.flatten_text_bytes(landmarks)[0], [_START, _END])
        self._alphabet = np.zeros(256, dtype=np.int32)
        self._alphabet[used_bytes] = np.arange(1, len(used_bytes) + 1)
        batches = [
            (
                indices,
                _compute_kernel_norms(byte_matrix),
                *_enumerate_subsequences(byte_matrix, self._alphabet),
            )
            for indices, byte_matrix in _group_by_length(landmarks)
        ]
        # One row per landmark subsequence; row 0 is reserved for unknown subsequences.
        known_ids = np.unique(
            np.concatenate([subseq_ids.ravel() for _, _, subseq_ids, _ in batches])
        )
        self._rows = np.zeros((len(used_bytes) + 1) ** 3, dtype=np.int32)
        self._rows[known_ids] = np.arange(1, len(known_ids) + 1)
        self._table = np.zeros((len(known_ids) + 1, len(landmarks)), dtype=np.float32)
        for indices, norms, subseq_ids, weights in batches:
            np.add.at(
                self._table, (self._rows[subseq_ids], indices), weights[:, None] / norms
            )
        eigvals, eigvecs = np.linalg.eigh(
            (self._table.T @ self._table).astype(np.float64)
        )
        self._whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the normalised kernel between each word and each landmark."""
        kernel = np.zeros((len(words), self._table.shape[1]), dtype=np.float32)
        for indices, byte_matrix in _group_by_length(words):
            subseq_ids, weights = _enumerate_subsequences(byte_matrix, self._alphabet)
            for word_index, rows, norm in zip(
                indices, self._rows[subseq_ids].T, _compute_kernel_norms(byte_matrix)
            ):
                kernel[word_index] = weights @ self._table[rows] / norm
        return kernel

    def features(self, words: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per word."""
        return (self.kernel(words) @ self._whitening).astype(np.float32)

    def linear(self, weights: np.ndarray) -> KernelSum:
        """Return a scorer that computes the dot product of a word's features and `weights`."""
        row_weights = self._table @ (self._whitening @ weights).astype(np.float32)
        return KernelSum(self._alphabet, row_weights[self._rows])
