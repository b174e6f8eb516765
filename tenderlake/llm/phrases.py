"""Detect phrases whose words are toxic only in combination, such as "go to hell"."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlake.llm import arrays
from tenderlake.llm.split_words import fuzzy_match_fragments

PHRASE_WORDS = (2, 3)

# A sentence's toxicity is attributed to a phrase if the phrase's odds are at least this many times
# those of any word in the sentence.
PHRASE_PENALTY = 4


@dataclass(frozen=True)
class PhraseBoundaryFilter:
    """An n-gram prefilter based on the first and last words of a set of phrases.

    Scoring every n-gram would be far more expensive than scoring single words, so the boundary
    words select which n-grams to score.
    """

    first_words: pa.Array
    last_words: pa.Array

    def find(
        self, vocab: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the start index and text of each n-gram with matching first and last words.

        Texts are encoded as `word_ids` into `vocab`. An n-gram may be one word longer than a
        phrase, and each of its boundary words may contain one inserted character.
        """
        is_first, is_last = (
            fuzzy_match_fragments(vocab, words)
            for words in (self.first_words, self.last_words)
        )
        candidate_starts = np.flatnonzero(is_first[word_ids])
        starts = []
        ngrams = []
        words_remaining = (
            offsets[offsets.searchsorted(candidate_starts, side="right")]
            - candidate_starts
        )
        for size in (*PHRASE_WORDS, PHRASE_WORDS[-1] + 1):
            valid_starts = candidate_starts[words_remaining >= size]
            starts.append(valid_starts[is_last[word_ids[valid_starts + size - 1]]])
            ngrams.append(build_ngrams(vocab, word_ids, starts[-1], size))
        return np.concatenate(starts), pa.concat_arrays(ngrams)


def build_ngrams(
    vocab: pa.Array, word_ids: np.ndarray, starts: np.ndarray, size: int
) -> pa.Array:
    """Build the space-separated n-gram of `size` words at each start index."""
    return pc.binary_join_element_wise(
        *(vocab.take(word_ids[starts + i]) for i in range(size)), " "
    )


def find_toxic_phrase_candidates(
    vocab: pa.Array,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    is_toxic: np.ndarray,
    max_word_odds: np.ndarray,
) -> tuple[PhraseBoundaryFilter, np.ndarray]:
    """Return a boundary filter for toxic phrases and the indices of the sentences they explain.

    Odds compare occurrences in toxic sentences with those in clean ones. `max_word_odds` holds the
    highest single-word odds in each sentence.
    """
    sentence_ids = arrays.owners(np.diff(offsets)).astype(np.int32)
    candidates = []
    for size in PHRASE_WORDS:
        starts = np.flatnonzero(sentence_ids[: 1 - size] == sentence_ids[size - 1 :])
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for i in range(size):
            hashes = arrays.mix64(hashes + word_ids[starts + i].astype(np.uint64) + 1)
        toxic_mask = is_toxic[sentence_ids[starts]]
        phrases = pa.array(hashes[toxic_mask]).dictionary_encode()
        phrase_ids = phrases.indices.to_numpy()
        starts = starts[toxic_mask]
        clean_matches = (
            pc.index_in(pa.array(hashes[~toxic_mask]), phrases.dictionary)
            .drop_null()
            .to_numpy()
        )
        odds = np.bincount(phrase_ids) / (
            np.bincount(clean_matches, minlength=len(phrases.dictionary)) + 1
        )
        candidates.append((starts, starts + size - 1, odds[phrase_ids]))
    first_pos, last_pos, odds = map(np.concatenate, zip(*candidates))
    order = np.lexsort((-odds, sentence_ids[first_pos]))
    best = order[arrays.run_start_mask(sentence_ids[first_pos[order]])]
    best = best[
        odds[best]
        >= PHRASE_PENALTY * np.maximum(max_word_odds[sentence_ids[first_pos[best]]], 1)
    ]
    boundary_filter = PhraseBoundaryFilter(
        *(vocab.take(np.unique(word_ids[pos[best]])) for pos in (first_pos, last_pos))
    )
    return boundary_filter, sentence_ids[first_pos[best]]
