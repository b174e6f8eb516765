import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm import arrays
from tenderlake.llm.ppm import BEFORE, END, PpmModel
from tenderlake.llm.unigram import score_unigram
from tests.llm.documents import (
    assert_rows,
    documents,
    edge_case_rows,
    random_text,
    split_words,
)


class ReferencePpm:
    """Byte-by-byte reference implementation of PPM using escape method C with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, byte in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.followers[context[start:]][byte] += 1

    def steps(self, text):
        data = (
            bytes([BEFORE] * self.order) + (text or "").encode().lower() + bytes([END])
        )
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def probability(self, context, byte):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            candidates = {
                b: n
                for b, n in self.followers[context[start:]].items()
                if b not in excluded
            }
            if candidates:
                probability *= candidates.get(byte, len(candidates)) / (
                    sum(candidates.values()) + len(candidates)
                )
            if byte in candidates:
                return probability
            excluded |= set(candidates)
        return probability / (256 - len(excluded))


@pytest.fixture(scope="module")
def split():
    rng = Random(0)
    texts = [random_text(rng, rng.randrange(80), vocabulary=300) for _ in range(60)]
    train_rows = [*enumerate([*texts[:40], texts[0], "Abracadabra É", None])]
    return train_rows, [
        *train_rows,
        *enumerate([*texts[40:], "ABRACADABRA é"], 100),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("order, common_grams", [(4, 10**6), (4, 50), (2, 0), (6, 500)])
def test_ppm_scores_match_reference(spark, split, order, common_grams):
    train_rows, rows = split
    rows = [row for row in rows if order == 2 or len(row[1] or "") < 100_000]
    reference = ReferencePpm([text for _, text in train_rows], order)
    probability = cache(reference.probability)
    expected = [
        (
            doc_id,
            math.fsum(math.log10(probability(*step)) for step in reference.steps(text)),
        )
        for doc_id, text in rows
    ]
    scores = PpmModel.fit(documents(spark, train_rows), order).score(
        documents(spark, rows), common_grams
    )
    assert_rows(scores.select("doc_id", "log10_probability"), expected)


def test_ppm_probabilities_sum_to_one_per_context(spark, split):
    model = PpmModel.fit(documents(spark, split[0]), order=3)
    contexts = [int.from_bytes(context) for context in (b" w1", b"bra", b"?ra", b"???")]
    ngrams = spark.range(256).selectExpr(
        f"explode(array{tuple(contexts)}) AS context", "id"
    )
    sums = Counter()
    for row in model.price(ngrams.selectExpr("context * 256L + id AS gram")).collect():
        sums[row.gram >> 8] += 2**-row.bits
    assert sums == pytest.approx(dict.fromkeys(contexts, 1))


@pytest.mark.parametrize("common_words", [10**6, 20])
def test_unigram_scores_match_laplace_smoothing_formula(spark, split, common_words):
    def tokenize(text):
        return [*split_words(text, lower_case=True), None]

    train_rows, rows = split
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        total = counts.total() + len(counts) + 1
        score = math.fsum(math.log10((count + 1) / total) for count in token_counts)
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    scores = score_unigram(
        documents(spark, rows), documents(spark, train_rows), common_words
    )
    assert_rows(scores.drop("text_hash"), expected)


def test_models_handle_empty_training_set(spark):
    docs = documents(spark, [(1, "ab")])
    empty_docs = documents(spark, [])
    assert PpmModel.fit(empty_docs).score(docs).first().bits == 24
    assert score_unigram(docs, empty_docs).drop("text_hash").first() == (
        1,
        2,
        0,
        0,
        0.0,
    )


def test_repeated_values_are_aggregated_per_document():
    values = pa.array(["x"] * 100_000 + ["y", "x", "y"])
    value_counts = arrays.segmented_value_counts(
        np.array([0, 0, 100_000, 100_003, 100_003]), values
    ).to_pylist()
    assert [
        [tuple(entry.values()) for entry in doc_counts] for doc_counts in value_counts
    ] == [[], [("x", 100_000)], [("x", 1), ("y", 2)], []]
