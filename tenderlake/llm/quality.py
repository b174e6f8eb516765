"""Document quality classifier using a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer, and the mean logit over all chunks gives one probability. The model
needs no vocabulary, so it handles any language and junk text the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tenderlake.llm import arrays, corpus
from tenderlake.llm.arrays import Batches
from tenderlake.sources.workspace import staged

CHUNK_BYTES = 96
STRIDE_BYTES = 84
EMBEDDING = 8
FILTER_BYTES = 4
FILTERS = 32
HIDDEN = 32

TRAINING_DOCS_PER_LABEL = 2000

# This byte never occurs in UTF-8, so it is safe for padding short texts.
_PAD_BYTE = 0xFF
_CHUNK_BATCH_SIZE = 64
_DOCS_PER_STEP, _CHUNKS_PER_STEP = 32, 6


def _chunk_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding window view of the bytes, chunk start offsets and chunk counts per text.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    data, offsets = arrays.flatten_text_bytes(texts)
    sizes = np.maximum(np.diff(offsets), CHUNK_BYTES)
    data = np.insert(data, np.repeat(offsets[1:], sizes - np.diff(offsets)), _PAD_BYTE)
    counts = -(-(sizes - CHUNK_BYTES) // STRIDE_BYTES) + 1
    text_idx = arrays.owners(counts)
    chunk_idx = arrays.concat_ranges(np.zeros_like(counts), counts)
    local_starts = np.minimum(chunk_idx * STRIDE_BYTES, sizes[text_idx] - CHUNK_BYTES)
    return (
        sliding_window_view(data, CHUNK_BYTES),
        arrays.sizes_to_offsets(sizes)[text_idx] + local_starts,
        counts,
    )


@dataclass(frozen=True)
class QualityModel:
    """Weights of the quality classifier (about 17 kB)."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Initialize random weights with a zeroed output layer, so every text scores 0.5."""

        def init_normal(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        fan_in = FILTER_BYTES * EMBEDDING
        return cls(
            init_normal(256, EMBEDDING, 0.5),
            init_normal(fan_in, FILTERS, fan_in**-0.5),
            init_normal(FILTERS, HIDDEN, FILTERS**-0.5),
            *(np.zeros(size, dtype=np.float32) for size in (HIDDEN, HIDDEN, 1)),
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = TRAINING_DOCS_PER_LABEL,
        steps: int = 600,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low quality.

        Uses at most `docs_per_label` documents per label. Each step takes a minibatch of documents
        and a few chunks sampled from the full text of each. Sampling runs on the executors, and
        only the sampled chunks are collected (18 kB per step). Classes are weighted equally.
        Returns an untrained model if either class is missing.
        """
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        with staged(
            corpus.sample_labelled_docs(docs, labels, docs_per_label)
        ) as sample:
            label_counts = dict(sample.groupBy("label").count().collect())
            if len(label_counts) < 2:
                return model
            visits = {
                label: steps * _DOCS_PER_STEP // (2 * label_counts[label]) + 1
                for label in label_counts
            }
            seeded = sample.withColumn("seed", xxhash64("text", lit(seed)))
            chunks = seeded.mapInArrow(
                partial(_sample_chunks, visits), "label int, chunks binary"
            )
            model._train(
                _iter_minibatches(chunks.toArrow().sort_by("chunks"), rng), steps
            )
        return model

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays in field order."""
        return [getattr(self, field.name) for field in fields(self)]

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text in `column` is high quality."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [
                self.probabilities(texts[part])
                for part in arrays.slice_texts_by_bytes(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return quality(corpus.text(column))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each in-memory text is high quality."""
        windows, starts, counts = _chunk_starts(texts)
        pooled = np.empty((len(starts), FILTERS), dtype=np.float32)
        for offset in range(0, len(starts), _CHUNK_BATCH_SIZE):
            batch_slice = slice(offset, offset + _CHUNK_BATCH_SIZE)
            pooled[batch_slice] = self._responses(windows[starts[batch_slice]]).max(
                axis=0
            )
        chunk_logits = self._hidden_layer(pooled) @ self.output
        mean_logits = (
            arrays.segmented_sum(chunk_logits, arrays.sizes_to_offsets(counts)) / counts
        )
        return arrays.sigmoid(mean_logits + self.output_bias)

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by (position, chunk, filter)."""
        windows = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
        inputs = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(-1, len(chunks), FILTERS)

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def gradients(
        self, chunks: np.ndarray, targets: np.ndarray
    ) -> tuple[float, "QualityModel"]:
        """Return the mean log loss and its gradients. Documents must have equal chunk counts."""
        responses = self._responses(chunks)
        pooled = responses.max(axis=0)
        hidden = self._hidden_layer(pooled)
        logits = (hidden @ self.output).reshape(len(targets), -1).mean(
            axis=1
        ) + self.output_bias

        errors = arrays.sigmoid(logits) - targets
        grad_chunk_logits = np.repeat(errors, len(chunks) // len(targets)) / len(chunks)
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling backpropagates only through each filter's argmax window.
        peaks = responses.argmax(axis=0)[:, :, None] + np.arange(FILTER_BYTES)
        peak_bytes = chunks[np.arange(len(chunks))[:, None, None], peaks]
        peak_inputs = self.embedding.take(peak_bytes, axis=0).reshape(
            len(chunks), FILTERS, -1
        )
        n_slots = FILTERS * FILTER_BYTES
        bins = peak_bytes.reshape(-1, n_slots).astype(np.intp) * n_slots + np.arange(
            n_slots
        )
        grad_bins = np.bincount(
            bins.ravel(), np.repeat(grad_pooled, FILTER_BYTES), 256 * n_slots
        )
        return np.mean(np.logaddexp(0, logits) - targets * logits), QualityModel(
            grad_bins.reshape(256, n_slots)
            @ self.filters.T.reshape(n_slots, EMBEDDING),
            np.einsum("cf,cfi->if", grad_pooled, peak_inputs),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunk_logits @ hidden,
            grad_chunk_logits.sum(keepdims=True),
        )

    def _train(
        self, minibatches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Update the weights in place using Adam with linear learning rate decay."""
        moments = [
            (np.zeros_like(layer), np.zeros_like(layer)) for layer in self.weights()
        ]
        for step, minibatch in zip(range(1, steps + 1), minibatches):
            gradients = self.gradients(*minibatch)[1].weights()
            step_size = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, gradient, (exp_avg, exp_avg_sq) in zip(
                self.weights(), gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                layer -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the text is high quality, for each row.

    A null or empty text is scored as one chunk of padding. Identical texts get the same score.
    """
    return docs.select("doc_id", model.score().alias("score"))


def _sample_chunks(visits: dict[int, int], batches: Batches) -> Batches:
    """Sample enough chunks from each document for `visits[label]` training examples."""
    for batch in arrays.split_batches(batches):
        windows, starts, counts = _chunk_starts(batch["text"])
        starts_by_doc = np.split(starts, counts.cumsum()[:-1])
        samples = []
        for doc_starts, row in zip(
            starts_by_doc, batch.drop_columns("text").to_pylist()
        ):
            rng = np.random.default_rng(row["seed"] % 2**64)
            sampled_starts = rng.choice(
                doc_starts, visits[row["label"]] * _CHUNKS_PER_STEP
            )
            samples.append(windows[sampled_starts].tobytes())
        yield pa.record_batch({"label": batch["label"], "chunks": samples})


def _iter_minibatches(
    samples: pa.Table, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shuffle the training examples and yield class-balanced minibatches."""
    per_label = _DOCS_PER_STEP // 2
    examples_by_label = []
    for label in (0, 1):
        chunks = (
            samples["chunks"]
            .filter(samples["label"].to_numpy() == label)
            .combine_chunks()
        )
        data, _ = arrays.flatten_text_bytes(chunks)
        examples_by_label.append(
            rng.permutation(data.reshape(-1, _CHUNKS_PER_STEP, CHUNK_BYTES))
        )
    targets = np.repeat(np.float32([0, 1]), per_label)
    for start in range(0, min(map(len, examples_by_label)) - per_label + 1, per_label):
        minibatch = np.concatenate(
            [examples[start : start + per_label] for examples in examples_by_label]
        )
        yield minibatch.reshape(-1, CHUNK_BYTES), targets
