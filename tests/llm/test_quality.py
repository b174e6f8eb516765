from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm.quality import (
    CHUNK_BYTES,
    STRIDE_BYTES,
    QualityModel,
    score_quality,
)
from tests.llm.documents import documents, edge_case_rows, random_text


@pytest.fixture
def random_model():
    random = np.random.default_rng(0)
    layers = QualityModel.untrained(random).weights()
    return QualityModel(
        *(layer + random.normal(0, 0.1, layer.shape) for layer in layers)
    )


def test_scores_match_reference_convolution_over_full_text(random_model):
    def chunk_logit(chunk):
        embedded = random_model.embedding[list(chunk)]
        pooled = np.max(
            [embedded[i : i + 4].ravel() @ random_model.filters for i in range(93)],
            axis=0,
        )
        hidden = np.maximum(pooled @ random_model.hidden + random_model.hidden_bias, 0)
        return hidden @ random_model.output + random_model.output_bias[0]

    def reference_score(text):
        data = text.encode().ljust(CHUNK_BYTES, b"\xff")
        starts = [
            *range(0, len(data) - CHUNK_BYTES, STRIDE_BYTES),
            len(data) - CHUNK_BYTES,
        ]
        return 1 / (
            1
            + np.exp(-np.mean([chunk_logit(data[i : i + CHUNK_BYTES]) for i in starts]))
        )

    text = random_text(Random(0), 1000)
    texts = ["", "é", *(text[:size] for size in (95, 96, 97, 180, 181)), text]
    expected = pytest.approx(list(map(reference_score, texts)), rel=1e-5)
    assert random_model.probabilities(pa.array(texts)) == expected


def test_gradients_match_finite_differences(random_model):
    random = np.random.default_rng(1)
    batch = random.integers(0, 256, (6, CHUNK_BYTES), dtype=np.uint8), np.array(
        [0.0, 1.0, 1.0]
    )
    loss, gradients = random_model.gradients(*batch)
    for layer, gradient in zip(random_model.weights(), gradients.weights()):
        perturbation = random.normal(0, 1e-7, layer.shape)
        layer += perturbation
        loss_delta = random_model.gradients(*batch)[0] - loss
        layer -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_training_and_scoring_handle_edge_case_rows(spark):
    random = Random(0)
    texts = [
        random_text(random, 40).replace(" ", " " if n % 2 else "$$$ ")
        for n in range(80)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    labelled = [(n, n % 2) for n in range(40)] + [
        (-1, 0),
        (-2, None),
        (-5, 1),
        (-8, 0),
        (-8, 1),
    ]
    labels = spark.createDataFrame(
        [*labelled, (None, 1), (999, 0)], "doc_id long, label int"
    )
    docs = documents(spark, rows)
    scores = score_quality(
        docs, QualityModel.fit(docs, labels, docs_per_label=15, steps=80)
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(round(dict(scores)[n]) == n % 2 for n in range(40, 80))


def test_single_class_training_yields_neutral_score(spark):
    docs = documents(spark, [(1, "text")])
    model = QualityModel.fit(docs, docs.selectExpr("doc_id", "1 AS label"))
    assert score_quality(docs, model).first().score == 0.5


def test_training_can_sample_every_chunk_of_long_text(spark, monkeypatch):
    texts = [random_text(Random(label), 1200) for label in (0, 1)]
    sampled_chunks = set()

    def record_chunks(model, minibatches, steps):
        sampled_chunks.update(
            chunk.tobytes() for chunks, _ in minibatches for chunk in chunks
        )

    monkeypatch.setattr(QualityModel, "_train", record_chunks)
    docs = documents(spark, list(enumerate(texts)))
    QualityModel.fit(docs, docs.selectExpr("doc_id", "doc_id AS label"), steps=30)
    assert len(sampled_chunks) > 200 and sampled_chunks == {
        text[min(start, len(text) - CHUNK_BYTES) :][:CHUNK_BYTES].encode()
        for text in texts
        for start in range(0, len(text), STRIDE_BYTES)
    }
