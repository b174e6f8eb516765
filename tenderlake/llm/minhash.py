"""Word shingle sets and their b-bit MinHash signatures.

See Li and König, "b-Bit Minwise Hashing" (2010).
"""

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from tenderlake.llm import arrays
from tenderlake.llm.arrays import TokenizedTexts
from tenderlake.llm.hamming import MultiIndex

# Minimum bits per probe, so that unrelated sets rarely collide among 10**11 documents.
PROBE_BITS = 40
MAX_SYMBOLS = 128


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only A-Z are lowercased. A non-empty text with fewer than `shingle_size` words yields one
    shingle, and a text with no words yields none.
    """
    tokens = TokenizedTexts(texts, lower_case=True)
    widths = np.minimum(tokens.per_text, shingle_size)
    counts = np.where(widths > 0, tokens.per_text - widths + 1, 0)
    hashes = tokens.span_hashes(
        arrays.concat_ranges(tokens.offsets[:-1], counts), np.repeat(widths, counts)
    )
    offsets = arrays.sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = arrays.run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], arrays.sizes_to_offsets(
        arrays.segmented_sum(distinct_mask, offsets)
    )


def compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return each set's MinHash values under `num_perm` random permutations, or 0 if empty."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    members = hashes.astype(np.uint32)
    multipliers = (
        arrays.mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.zeros((len(non_empty), num_perm), dtype=np.uint64)
    permuted = np.empty_like(members)
    for perm_idx, multiplier in enumerate(multipliers):
        np.multiply(members, multiplier, out=permuted)
        min_hashes[non_empty, perm_idx] = np.minimum.reduceat(permuted, starts)
    return arrays.mix64(min_hashes)


def miss_probability(index: MultiIndex, similarity: float) -> float:
    """Return the probability that a pair with this Jaccard similarity exceeds the index radius."""
    p_mismatch = (1 - similarity) * (1 - 2.0**-index.bits)
    return math.fsum(
        math.comb(index.symbols, k)
        * p_mismatch**k
        * (1 - p_mismatch) ** (index.symbols - k)
        for k in range(index.radius + 1, index.symbols + 1)
    )


def choose_index(similarity: float, max_miss: float) -> MultiIndex:
    """Choose an index whose false negative rate at `similarity` is at most `max_miss`.

    Prefers the longest chunks, then the fewest: longer chunks give smaller buckets, and each symbol
    adds one join key per document.
    """
    for chunk_size in range(8, 1, -1):
        for num_chunks in count(1):
            if chunk_size * num_chunks > MAX_SYMBOLS:
                break
            index = MultiIndex(
                chunk_size * num_chunks,
                math.ceil(PROBE_BITS / (chunk_size - 1)),
                2 * num_chunks - 1,
            )
            if miss_probability(index, similarity) <= max_miss:
                return index
    raise ValueError(f"a similarity of {similarity} is too low for signatures to find")
