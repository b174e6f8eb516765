import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm import pair_tiles, ranked_ids
from tenderlake.llm.collocations import Collocations, _score_phrases, mine_collocations
from tenderlake.llm.pair_tiles import Pairs, merge_pair_counts
from tests.llm.documents import assert_rows, documents, edge_case_rows, random_text


def make_language_documents(spark, rows, languages):
    return documents(spark, rows, languages).withColumnRenamed("source", "lang")


def reference_collocations(rows, languages, min_count, max_words, per_language):
    counts, totals = Counter(), Counter()
    for (_, text), language in zip(rows, languages):
        language = "und" if language is None else language
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals[language] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (language, ngram)
                    for ngram in zip(*(words[i:] for i in range(size)))
                )
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    fragments = {
        (language, words[start:end])
        for (language, words), n in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * n >= 80 * counts[language, words[start:end]]
    }
    scored = []
    for language, words in candidates.keys() - fragments:
        n = candidates[language, words]
        split_points = range(1, len(words))
        split_counts = [
            (counts[language, words[:k]], counts[language, words[k:]])
            for k in split_points
        ]
        first, rest = min(split_counts, key=lambda pair: 2_000_000 * n // sum(pair))
        scored.append(
            (language, " ".join(words), n, first, rest, 2_000_000 * n // (first + rest))
        )
    scored.sort(key=lambda row: (-row[5], -row[2], row[1].encode()))
    return [
        (*row, rank, totals[language])
        for language in totals
        for rank, row in enumerate(
            [r for r in scored if r[0] == language][:per_language], 1
        )
    ]


def best(collocations, per_language):
    columns = (
        "lang",
        "phrase",
        "count",
        "first_count",
        "rest_count",
        "score",
        "rank",
        "n",
    )
    return collocations.best(per_language).select(*columns)


@pytest.mark.parametrize("max_broadcast, max_words", [(10**6, 5), (7, 4), (0, 3)])
def test_collocations_match_reference_for_any_broadcast_limit(
    spark, monkeypatch, max_broadcast, max_words
):
    monkeypatch.setattr(pair_tiles, "PAIRS_AT_ONCE", 5000)
    monkeypatch.setattr(ranked_ids, "_BLOCK_BYTES", 20_000)
    rng = Random(0)
    phrases = [
        "New York City Hall",
        "São\tPAULO é",
        f"{'long' * 30} word",
        "a a a a a",
        "😀 \uffff",
    ]

    def make_text():
        parts = rng.choices(
            [*phrases, random_text(rng, 6, 5), random_text(rng, 9, 700)], k=3
        )
        return "".join(part + rng.choice(" \t .,;:!?\n\v\f\r") for part in parts)

    rows = [(n, make_text()) for n in range(1500)] + edge_case_rows()
    languages = [rng.choice(["en", "en", "pt br", "", None, "und"]) for _ in rows]
    collocations = mine_collocations(
        make_language_documents(spark, rows, languages), 3, max_words, max_broadcast
    )
    for per_language in (10**6, 25):
        expected = reference_collocations(rows, languages, 3, max_words, per_language)
        assert len(expected) >= 100
        assert_rows(best(collocations, per_language), expected)


def test_counts_and_scores_match_worked_example(spark):
    texts = ["Rio de Janeiro"] * 4 + [
        "de Janeiro, rio",
        "de janeiro. De",
        "ha ha ha ha",
    ]
    collocations = mine_collocations(
        make_language_documents(spark, list(enumerate(texts)), ["pt"] * 7), min_count=3
    )
    assert_rows(
        collocations.phrases.select("phrase", "count", "cut", "longer_count"),
        [
            ("rio de", 4, 1, 4),
            ("de janeiro", 6, 1, 4),
            ("rio de janeiro", 4, 1, 0),
            ("ha ha", 3, 1, 0),
        ],
    )
    assert_rows(
        best(collocations, 10),
        [
            ("pt", "de janeiro", 6, 7, 6, 923076, 1, 22),
            ("pt", "ha ha", 3, 4, 4, 750000, 2, 22),
            ("pt", "rio de janeiro", 4, 5, 6, 727272, 3, 22),
        ],
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    count = 3 * 10**18 - 1
    first_count = 6 * 10**18
    rest_count = 6 * 10**18
    phrases = spark.sql(
        f"""SELECT 0L AS id, 0L AS left, 1L AS right, 'en' AS lang, 'a b' AS phrase, {count} AS count,
        array({first_count}, {count}) AS starts, array({rest_count}, {count}) AS ends"""
    )
    collocations = Collocations(
        _score_phrases(phrases), spark.sql("SELECT 'en' AS lang, 0 AS n")
    )
    assert collocations.best(1).first().score == 499_999


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ". ,")], [(1, "too rare")]])
def test_corpus_without_frequent_words_has_no_phrases(spark, rows):
    collocations = mine_collocations(
        make_language_documents(spark, rows, None), max_words=3
    )
    assert collocations.best(10).collect() == []


@settings(max_examples=20, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 40_000),
    st.sampled_from([0, 250, 2**39 - 2**20]),
)
def test_dense_and_sparse_tile_counts_match_reference(seed, size, min_id):
    rng = np.random.default_rng(seed)
    left, right = min_id + rng.zipf(1.3, (2, size)) % 2**20
    pairs = Pairs(left, right, rng.integers(1, 2**30, size))
    expected = Counter()
    for *pair, count in zip(*(column.tolist() for column in pairs)):
        expected[tuple(pair)] += 2 * count
    merged = merge_pair_counts([pairs, pairs])
    assert sorted(zip(zip(merged.left, merged.right), merged.count)) == sorted(
        expected.items()
    )


def test_dense_tile_is_distributed_evenly_across_stripes():
    left, right = np.divmod(np.arange(2**16), 2**pair_tiles.TILE_BITS)
    stripes = pair_tiles._encode_stripes(Pairs(left, right, np.ones_like(left)), 64)
    sizes = [len(pairs) for pairs in stripes["pairs"].to_pylist()]
    assert len(sizes) == 64 and max(sizes) < 1.3 * min(sizes)
