"""An FM-index over integer sequences, with search vectorized across many patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), Claude and
Navarro, "The Wavelet Matrix" (2012), and Ohlebusch, Gog and Kügel, "Computing Matching Statistics
and Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from tenderlake.llm.arrays import sizes_to_offsets, owners, run_start_mask

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence stored as a wavelet matrix, using 1.5 bits per element per level."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self._levels = []
        for level in range(bits):
            is_set = (values & (1 << level)) != 0
            packed = np.zeros(len(values) // 64 + 1, dtype="<u8")
            packed.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(
                is_set, bitorder="little"
            )
            word_ranks = sizes_to_offsets(np.bitwise_count(packed)).astype(np.int32)
            self._levels.append((packed, word_ranks, len(values) - int(word_ranks[-1])))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before its position) plus a per-symbol offset."""
        for level, (packed, word_ranks, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            popcount = np.bitwise_count(
                packed.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
            )
            rank1 = word_ranks.take(word_idx) + popcount
            positions = np.where(
                symbols & (1 << level), n_zeros + rank1, positions - rank1
            )
        return positions


class _BlockMinIndex:
    """Finds the next value below a bound using aligned block minima. Values must end with 0."""

    def __init__(self, values: np.ndarray) -> None:
        self._minima = [values]
        while len(values) > 1:
            values = np.append(values, values[-1:]) if len(values) % 2 else values
            values = np.minimum(values[::2], values[1::2])
            self._minima.append(values)

    def __call__(self, positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        def skip_block(level: int) -> np.ndarray:
            block = positions >> level
            can_skip = self._minima[level].take(block) >= bounds
            return np.where(can_skip, (block + 1) << level, positions)

        height = 0
        while ((next_positions := skip_block(height)) != positions).any():
            positions, height = next_positions, height + 1
        for level in reversed(range(height)):
            positions = skip_block(level)
        return positions


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort `keys`.

    When a key and its index fit in 63 bits, packing them and sorting the packed values is several
    times faster than `np.argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    The last symbol of the text must be unique.
    """
    ranks = [text]
    while True:
        shift = 1 << (len(ranks) - 1)
        keys = ranks[-1].astype(np.int64) * (int(ranks[-1].max()) + 1)
        keys[:-shift] += ranks[-1][shift:]
        order = _argsort(keys)
        is_run_start = run_start_mask(keys[order])
        if is_run_start.all():
            break
        ranks.append(np.empty(len(text), dtype=np.int32))
        ranks[-1][order] = np.cumsum(is_run_start, dtype=np.int32)
    lcp = np.zeros(len(text) - 1, dtype=np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank.take(order[:-1] + lcp) == rank.take(order[1:] + lcp)) * (
            1 << level
        )
    return order, lcp


class FMIndex:
    """An index over one or more sequences of non-negative symbols, concatenated with offsets.

    The sequences and their suffix array are not retained. The index stores only the Burrows-Wheeler
    transform in a wavelet tree, and the LCP array used to shorten a match that cannot be extended.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        n_sequences = len(offsets) - 1
        self._size = len(symbols) + n_sequences
        self._alphabet = int(symbols.max(initial=0)) + 1

        # Terminate each sequence with a unique sentinel so no common prefix crosses a boundary.
        text = np.empty(self._size, dtype=np.int32)
        text[np.arange(len(symbols)) + owners(np.diff(offsets))] = symbols
        text[offsets[1:] + np.arange(n_sequences)] = (
            self._alphabet + 1 + np.arange(n_sequences)
        )
        suffix_array, lcp = _build_suffix_array(text)

        # The code `_alphabet` never occurs in the text and is reserved for out-of-alphabet symbols.
        bwt = np.minimum(text[suffix_array - 1], self._alphabet + 1)
        self._tree = WaveletTree(bwt, (self._alphabet + 1).bit_length())
        codes = np.arange(self._alphabet + 1)
        cumulative_counts = sizes_to_offsets(
            np.bincount(symbols, minlength=self._alphabet)
        )
        self._shift = cumulative_counts - self._tree.descend(
            codes, np.zeros_like(codes)
        )

        self._shared = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self._next_below = _BlockMinIndex(self._shared)
        self._previous_below = _BlockMinIndex(self._shared[::-1].copy())

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query sequences.

        A match for sequence `i` must occur at least `min_occurrences[i]` times, so 2 excludes the
        self-match of an indexed sequence. Each backward search step either extends the match by one
        symbol or shortens it to its longest prefix that occurs more often.
        """
        symbols = np.minimum(symbols, self._alphabet)
        lengths = np.zeros(len(symbols), dtype=np.int32)
        start, position = offsets[:-1], offsets[1:] - 1
        intervals = np.tile([[0], [self._size]], len(start))
        length = np.zeros(len(start), dtype=np.int64)
        while (active := position >= start).any():
            start = start[active]
            position = position[active]
            length = length[active]
            intervals = intervals[:, active]
            min_occurrences = min_occurrences[active]
            symbol = symbols[position]
            narrowed = self._tree.descend(symbol, intervals) + self._shift[symbol]
            extends = narrowed[1] - narrowed[0] >= min_occurrences
            shortens = ~extends & (length > 0)
            intervals = np.where(extends, narrowed, intervals)
            length = length + extends
            intervals[:, shortens], length[shortens] = self._parents(
                intervals[:, shortens]
            )
            lengths[position] = length
            position = position - ~shortens
        return lengths

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and their common prefix lengths."""
        length = self._shared[intervals].max(axis=0)
        bound = np.maximum(length, 1)
        low = self._size - self._previous_below(self._size - intervals[0], bound)
        parents = np.stack([low, self._next_below(intervals[1], bound)])
        return np.where(length > 0, parents, [[0], [self._size]]), length
