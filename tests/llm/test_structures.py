"""Tests for the array helpers and succinct data structures against pure-Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm import arrays
from tenderlake.llm.elias_fano import EliasFano
from tenderlake.llm.fm_index import FMIndex
from tests.llm.documents import split_words

sequences = st.lists(st.lists(st.integers(0, 3), max_size=25), min_size=1, max_size=6)
no_deadline = settings(deadline=None, database=None)


def flatten_with_offsets(lists):
    symbols = np.array([symbol for seq in lists for symbol in seq], dtype=np.int64)
    return symbols, arrays.sizes_to_offsets([len(seq) for seq in lists])


@no_deadline
@given(st.lists(st.text("aAbÉ \t\n 😀\x00", max_size=70), min_size=2), st.booleans())
def test_tokenizing_sliced_array_matches_regex_split(texts, lower_case):
    words = arrays.TokenizedTexts(pa.array(texts)[1:], lower_case=lower_case)
    expected = [split_words(text, lower_case) for text in texts[1:]]
    assert arrays.to_list_array(words.offsets, words.strings()).to_pylist() == expected
    flat_words = sum(expected, [])
    hashes = words.span_hashes(np.arange(len(words)), 1).tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(70)
        for pos in range(size)
    ]
    words = arrays.TokenizedTexts(pa.array(variants))
    assert len(set(words.span_hashes(np.arange(len(words)), 1))) == len(variants)


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4, 4], [4])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 3], [4, 4, 4]]


@no_deadline
@given(sequences, st.lists(st.lists(st.integers(0, 5), max_size=25)), st.integers(1, 3))
def test_matching_statistics_match_naive_search(indexed, unindexed, min_occurrences):
    def longest_match_length(pattern):
        suffixes = [seq[start:] for seq in indexed for start in range(len(seq))]
        return max(
            size
            for size in range(len(pattern) + 1)
            if not size
            or sum(seq[:size] == pattern[:size] for seq in suffixes) >= min_occurrences
        )

    queries = indexed + unindexed
    min_counts = np.full(len(queries), min_occurrences)
    actual = FMIndex(*flatten_with_offsets(indexed)).matching_statistics(
        *flatten_with_offsets(queries), min_counts
    )
    assert actual.tolist() == [
        longest_match_length(seq[start:])
        for seq in queries
        for start in range(len(seq))
    ]


@no_deadline
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**40), min_size=1), st.integers(1, 40)
)
def test_elias_fano_round_trip(deltas, repeats):
    values = np.cumsum(deltas * repeats)
    decoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    indices = np.random.default_rng(0).permutation(len(values))
    assert decoded.select(indices).tolist() == values[indices].tolist()


def test_elias_fano_size_is_near_theoretical_minimum():
    values = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    bits_per_value = 8 * len(EliasFano.encode(values).to_bytes()) / len(values)
    assert bits_per_value < np.log2(values[-1] / len(values)) + 2.25


def test_elias_fano_rejects_invalid_values_and_indices():
    for values in ([], [-1], [2, 1]):
        with pytest.raises(ValueError):
            EliasFano.encode(values)
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])
