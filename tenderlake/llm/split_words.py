"""Rejoin words that were split with whitespace to evade a filter."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlake.llm import arrays
from tenderlake.llm.subsequences import SPAN_BYTES

# The kernel's window size, plus one inserted character at each end.
_RUN_CHARACTERS = SPAN_BYTES + 2


def fuzzy_match_fragments(words: pa.Array, fragments: pa.Array) -> np.ndarray:
    """Return a mask of the words that match a fragment with at most one inserted character."""
    is_match = pc.is_in(words, fragments).to_numpy(zero_copy_only=False, writable=True)
    lengths = pc.utf8_length(words).to_numpy()
    candidates = np.flatnonzero(~is_match & (lengths <= SPAN_BYTES))
    for position in range(lengths[candidates].max(initial=0)):
        candidates = candidates[lengths[candidates] > position]
        shortened = pc.utf8_replace_slice(
            words.take(candidates), position, position + 1, ""
        )
        is_match[candidates] |= pc.is_in(shortened, fragments).to_numpy(
            zero_copy_only=False
        )
    return is_match


@dataclass(frozen=True)
class SplitWords:
    """Prefixes and suffixes of target words, plus the common (`ordinary`) words that match them.

    Scoring every run of adjacent words would be far more expensive than scoring single words, so
    these fragments are used to prefilter candidate runs.
    """

    openings: pa.Array
    endings: pa.Array
    ordinary: pa.Array

    @classmethod
    def of(cls, target_words: pa.Array, common_words: pa.Array) -> "SplitWords":
        """Build the fragments of `target_words` and record which `common_words` match them."""
        words = [word for word in target_words.to_pylist() if len(word) <= SPAN_BYTES]
        splits = [(word[:i], word[i:]) for word in words for i in range(1, len(word))]
        prefixes, suffixes = (
            pa.array(sorted({split[side] for split in splits}), pa.string())
            for side in range(2)
        )
        is_fragment = fuzzy_match_fragments(
            common_words, pa.concat_arrays([prefixes, suffixes])
        )
        return cls(prefixes, suffixes, common_words.filter(is_fragment))

    def rejoin(
        self,
        words: pa.Array,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        margins: np.ndarray,
        score_fn: Callable[[pa.Array], np.ndarray],
    ) -> np.ndarray:
        """Return updated per-token margins after rejoining split words.

        `word_ids` indexes into the distinct `words`. A candidate is a run of any number of tokens
        in one text that starts with a prefix, ends with a suffix and fits the kernel's window.
        Either end may contain one inserted character. Runs with common words at both ends are
        left unchanged.

        If `score_fn` gives the joined word a positive margin above that of every token in the run,
        the first token gets that margin and the others get -1.
        """
        is_prefix, is_suffix = (
            fuzzy_match_fragments(words, fragments)[word_ids]
            for fragments in (self.openings, self.endings)
        )
        is_common = pc.is_in(words, self.ordinary).to_numpy(zero_copy_only=False)[
            word_ids
        ]
        char_offsets = arrays.sizes_to_offsets(
            pc.utf8_length(words).to_numpy()[word_ids]
        )
        starts = np.flatnonzero(is_prefix)
        margins = margins.copy()
        words_remaining = offsets[offsets.searchsorted(starts, side="right")] - starts
        words_in_window = (
            char_offsets.searchsorted(
                char_offsets[starts] + _RUN_CHARACTERS, side="right"
            )
            - 1
            - starts
        )
        max_lengths = np.minimum(words_remaining, words_in_window)
        for run_length in range(2, max_lengths.max(initial=0) + 1):
            starts = starts[max_lengths >= run_length]
            max_lengths = max_lengths[max_lengths >= run_length]
            ends = starts + run_length - 1
            is_candidate = is_suffix[ends] & ~(is_common[starts] & is_common[ends])
            runs = starts[is_candidate, None] + np.arange(run_length)
            joined = pc.binary_join_element_wise(*map(words.take, word_ids[runs].T), "")
            joined = joined.dictionary_encode()
            joined_margins = score_fn(joined.dictionary)[joined.indices.to_numpy()]
            should_merge = joined_margins > margins[runs].max(axis=1, initial=0)
            margins[runs[should_merge]] = -1
            margins[runs[should_merge, 0]] = joined_margins[should_merge]
        return margins
