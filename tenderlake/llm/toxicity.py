"""Toxicity classifier based on a support vector machine (SVM) with a subsequence kernel.

The model is trained on labelled sentences using multiple-instance learning. Each sentence is a bag
of words scored by its maximum word margin, so all words in a clean sentence must be clean and at
least one word in a toxic sentence must be toxic; see Andrews et al., "Support Vector Machines for
Multiple-Instance Learning" (2002). A document is scored on its three most toxic words, so length
does not dilute the score. Words split by whitespace are rejoined, and text without spaces is scored
in overlapping spans. A second SVM is trained the same way to detect toxic phrases made up of
individually clean words. There is no built-in word list.
"""

import logging
import string
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count_if,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    stack,
    transform,
    when,
    xxhash64,
)

from tenderlake.llm import arrays, corpus, phrases
from tenderlake.llm.arrays import Batches, TokenizedTexts
from tenderlake.llm.phrases import PHRASE_PENALTY, PHRASE_WORDS, PhraseBoundaryFilter
from tenderlake.llm.split_words import SplitWords
from tenderlake.llm.subsequences import KernelSum, Nystrom, split_into_spans
from tenderlake.sources.workspace import materialize, session_defaults, staged, staging

log = logging.getLogger(__name__)

TRAINING_DOCS_PER_LABEL = 2000
TOXIC_SENTENCES, CLEAN_SENTENCES = 10_000, 100_000
SENTENCE_CHARACTERS = 300
LANDMARKS = 512

_WITNESS_PASSES, _MINING_PASSES = 3, 2
_NEGATIVES_PER_PASS = 800
_SVM_COST = 10.0
_CALIBRATION_PENALTY = 0.25
_STEM_CHARACTERS, _INNER_STEM_BYTES = 4, 6
_TOP_TOXIC_WORDS = 3
_IS_PUNCTUATION = bytes(chr(code) in string.punctuation for code in range(256))

# Disable ICU case mappings: on first use, each executor spends seconds scanning all of Unicode.
_JVM_CASE_MAPPINGS = {"spark.sql.icu.caseMappings.enabled": "false"}


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary, the token IDs and each text's token offsets.

    Lower-cases words, strips ASCII punctuation and joins s p a c e d letters.
    """
    data, offsets = arrays.flatten_text_bytes(texts)
    is_punctuation = arrays.flatten_text_bytes(texts, _IS_PUNCTUATION)[0].view(bool)
    offsets = offsets - np.searchsorted(np.flatnonzero(is_punctuation), offsets)
    tokens = TokenizedTexts(
        arrays.strings(data[~is_punctuation], offsets), lower_case=True
    )
    is_single_char = tokens.sizes == np.where(tokens.data[tokens.starts] < 0x80, 1, 2)
    is_boundary = np.ones(len(tokens) + 1, dtype=bool)
    is_boundary[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_boundary[tokens.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    data, word_offsets = arrays.flatten_text_bytes(tokens.strings())
    encoded = arrays.strings(data, word_offsets[boundaries]).dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
    token_ids = lowercased.indices.take(encoded.indices).to_numpy()
    return lowercased.dictionary, token_ids, np.searchsorted(boundaries, tokens.offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity SVM. If `decision` is None, no words were learned and none is toxic.

    `curve` holds the coefficients that map a text's top three margins and a constant 1 to the logit
    of its score. Before calibration, only the highest margin is used. `splits` determines which
    adjacent words are also scored as one word. `phrase_machine` scores the n-grams selected by
    `phrase_ends`.
    """

    decision: KernelSum | None = None
    bias: float = -1.0
    curve: tuple[float, ...] = (5.0, 0.0, 0.0, 0.0)
    splits: SplitWords | None = None
    phrase_machine: "ToxicityModel | None" = None
    phrase_ends: PhraseBoundaryFilter | None = None

    @classmethod
    def fit_documents(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = TRAINING_DOCS_PER_LABEL,
        toxic_sentences: int = TOXIC_SENTENCES,
        clean_sentences: int = CLEAN_SENTENCES,
    ) -> "ToxicityModel":
        """Train and calibrate on `labels` (`doc_id`, `label`), sampling up to `docs_per_label`.

        `toxic_sentences` and `clean_sentences` cap the number of sentences used by `fit`.
        """
        with staged(
            corpus.sample_labelled_docs(docs, labels, docs_per_label).distinct()
        ) as sample:
            model = cls.fit(label_sentences(sample), toxic_sentences, clean_sentences)
            return model.calibrated(sample)

    @classmethod
    def fit(
        cls,
        sentences: DataFrame,
        toxic_sentences: int = TOXIC_SENTENCES,
        clean_sentences: int = CLEAN_SENTENCES,
        landmarks: int = LANDMARKS,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on deduplicated sentences (`text`, `label`), sampled up to each class's limit.

        Label 1 is toxic and 0 is clean; other labels are ignored. Texts longer than twice
        `SENTENCE_CHARACTERS` are split like documents. If nothing can be learned, e.g. because a
        class is missing, a warning is logged and the model treats every text as clean.
        """
        sentences = sentences.select(
            corpus.text().alias("text"), col("label").cast("int")
        )
        is_long = length("text") > 2 * SENTENCE_CHARACTERS
        if not sentences.filter(is_long).isEmpty():
            sentences = sentences.filter(~is_long).union(
                label_sentences(sentences, is_long)
            )
        sample = corpus.sample_per_label(
            sentences.distinct(), "text", {0: clean_sentences, 1: toxic_sentences}
        )
        sample = sample.toArrow().sort_by(
            [("label", "ascending"), ("text", "ascending")]
        )
        is_toxic = sample["label"].to_numpy() == 1
        model = _train(sample["text"].combine_chunks(), is_toxic, landmarks, seed)
        del sample
        arrays.release_memory()
        if not (model.decision or model.phrase_machine):
            log.warning(
                "the labels taught the toxicity model nothing, so it passes every text"
            )
        return model

    def calibrated(self, sample: DataFrame) -> "ToxicityModel":
        """Calibrate by logistic regression on a bounded sample of documents (`text`, `label`).

        The fit is regularized towards the current curve, which changes only as much as the labels
        require, e.g. when clean texts often contain one toxic word.
        """

        def extract_features(batches: Batches) -> Batches:
            for batch in arrays.split_batches(batches):
                features = self._curve_inputs(batch["text"])
                vectors = arrays.to_list_array(
                    np.arange(len(batch) + 1) * features.shape[1], features.ravel()
                )
                yield pa.record_batch({"inputs": vectors, "label": batch["label"]})

        sample = sample.select(corpus.text().alias("text"), col("label").cast("int"))
        rows = sorted(
            sample.dropna()
            .mapInArrow(extract_features, "inputs array<double>, label int")
            .collect()
        )
        if not (self.decision or self.phrase_machine) or not rows:
            return self
        return replace(
            self,
            curve=_fit_calibration_curve(
                *map(np.array, zip(*rows)), np.array(self.curve)
            ),
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return SVM margins for normalized words: roughly <= -1 if clean and >= 1 if toxic."""
        return (
            self.decision(words) if self.decision else np.zeros(len(words))
        ) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text."""
        return arrays.sigmoid(self._curve_inputs(texts) @ self.curve)

    def _curve_inputs(self, texts: pa.Array) -> np.ndarray:
        """Return each text's top margins, clipped to [-1, 1] and padded with -1, and a constant 1."""
        vocabulary, token_ids, offsets = _normalize_words(texts)
        margins = self.margins(vocabulary)[token_ids]
        if self.splits:
            margins = self.splits.rejoin(
                vocabulary, token_ids, offsets, margins, self.margins
            )
        if self.phrase_machine:
            starts, ngrams = self.phrase_ends.find(vocabulary, token_ids, offsets)
            ngrams = ngrams.dictionary_encode()
            phrase_margins = self.phrase_machine.margins(ngrams.dictionary)[
                ngrams.indices.to_numpy()
            ]
            np.maximum.at(margins, starts, phrase_margins)
        margins = margins.clip(-1, 1)
        lengths = np.diff(offsets)
        features = np.tile([-1.0] * _TOP_TOXIC_WORDS + [1.0], (len(texts), 1))
        starts = offsets[:-1][lengths > 0]
        for rank in range(_TOP_TOXIC_WORDS):
            features[lengths > 0, rank] = max_margins = np.maximum.reduceat(
                margins, starts
            )
            max_indices = np.flatnonzero(
                margins == np.repeat(max_margins, lengths[lengths > 0])
            )
            margins[max_indices[max_indices.searchsorted(starts)]] = -1
        return features

    def score(self, column: str = "text") -> Column:
        """Return a column expression that computes the toxicity score of a text column."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            slices = arrays.slice_texts_by_bytes(texts)
            return pa.array(
                np.concatenate([[], *(self.probabilities(texts[s]) for s in slices)])
            )

        return toxicity(corpus.text(column))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` between 0 and 1 for each input row.

    Null and empty texts score the same as fully clean text. Identical texts get identical scores.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`."""
    return docs.filter(model.score() < threshold)


def label_sentences(sample: DataFrame, doc_filter: Column | bool = True) -> DataFrame:
    """Derive labelled sentences (`text`, `label`) from labelled documents matching `doc_filter`.

    All sentences in a clean document are labelled clean. Words, stems and phrases are scored by
    their odds of appearing in toxic versus clean documents, and each sentence takes the maximum.
    In a toxic document, sentences with odds above a third of the document's maximum are labelled
    toxic and the rest are dropped.
    """
    chunk_pattern = lit(rf"(?s)\S.{{0,{SENTENCE_CHARACTERS}}}\S{{0,40}}")
    sentences = transform(
        split("text", r"[.!?]\s+|\n"),
        lambda sentence: regexp_extract_all(sentence, chunk_pattern, 0),
    )
    with session_defaults(sample.sparkSession, _JVM_CASE_MAPPINGS), staging() as stage:
        sentence_text = explode(array_distinct(flatten(sentences))).alias("text")
        doc_hash = xxhash64("text").alias("doc")
        sentences_df = stage(
            sample.select(
                doc_hash, "label", lit(doc_filter).alias("wanted"), sentence_text
            )
        )
        cues_df = _with_cues(sentences_df)
        doc_cues_df = cues_df.select("cue", "handicap", "doc", "label").distinct()
        odds = count_if(col("label") == 1) / (count_if(col("label") == 0) + 1)
        cue_odds_df = doc_cues_df.groupBy("cue").agg(
            (odds / F.max("handicap")).alias("odds")
        )
        cue_odds_df = stage(cue_odds_df.filter(col("odds") >= 2))
        scored_df = cues_df.filter(col("wanted") & (col("label") == 1)).join(
            cue_odds_df, "cue"
        )
        scored_df = scored_df.groupBy("doc", "text", "label").agg(
            F.max("odds").alias("odds")
        )
        max_odds = F.max("odds").over(Window.partitionBy("doc"))
        toxic_df = scored_df.withColumn("worst", max_odds).filter(
            3 * col("odds") > col("worst")
        )
        clean_df = sentences_df.filter(col("wanted") & (col("label") == 0))
        return materialize(
            toxic_df.select("text", "label").union(clean_df.select("text", "label"))
        )


def _with_cues(sentences: DataFrame) -> DataFrame:
    """Explode to one row per word, stem and phrase, with a hash (`cue`) and penalty (`handicap`)."""
    words = split(regexp_replace(lower("text"), r"\p{Punct}", ""), r"\s+")
    exploded_df = sentences.withColumn("words", words).select("*", posexplode("words"))
    word, position = col("col"), col("pos")
    cues = [
        (xxhash64(word), 1),
        (xxhash64(word.substr(1, _STEM_CHARACTERS), lit("-")), 1),
    ]
    for size in PHRASE_WORDS:
        ngram = [get("words", position + offset) for offset in range(size)]
        cues.append((when(ngram[-1].isNotNull(), xxhash64(*ngram)), PHRASE_PENALTY))
    stacked = stack(lit(len(cues)), *(lit(part) for cue in cues for part in cue))
    return exploded_df.select(
        *sentences.columns, stacked.alias("cue", "handicap")
    ).dropna(subset="cue")


class _Bags(NamedTuple):
    """Sentences represented as bags of distinct `spans`, with per-class occurrence counts.

    `numbers` and `sentence` hold the span ID and sentence ID of each occurrence. `odds` is the
    highest toxic-to-clean ratio of the span itself or of any stem it shares with other spans.
    """

    spans: pa.Array
    numbers: np.ndarray
    sentence: np.ndarray
    in_toxic: np.ndarray
    in_clean: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(
        cls,
        vocabulary: pa.Array,
        token_ids: np.ndarray,
        sentence_ids: np.ndarray,
        is_toxic: np.ndarray,
    ) -> "_Bags":
        """Build bags from token occurrences. A long word adds all of its spans to the bag."""
        spans, span_counts = split_into_spans(vocabulary)
        encoded = spans.dictionary_encode()
        spans = encoded.dictionary
        word_span_ids = encoded.indices.to_numpy()
        sentence_ids = np.repeat(sentence_ids, span_counts[token_ids])
        token_ids = word_span_ids[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(span_counts)[token_ids], span_counts[token_ids]
            )
        ]
        toxic_counts = np.bincount(
            token_ids[is_toxic[sentence_ids]], minlength=len(spans)
        )
        clean_counts = np.bincount(
            token_ids[~is_toxic[sentence_ids]], minlength=len(spans)
        )
        odds = toxic_counts / (clean_counts + 1)
        prefixes = np.arange(len(spans)), pc.utf8_slice_codeunits(
            spans, 0, _STEM_CHARACTERS
        )
        subword_span_ids = np.unique(
            word_span_ids[np.repeat(span_counts > 1, span_counts)]
        )
        for span_ids, stems in (
            prefixes,
            _extract_inner_stems(spans, subword_span_ids),
        ):
            stem_ids = stems.dictionary_encode().indices.to_numpy()
            stem_odds = np.bincount(stem_ids, toxic_counts[span_ids]) / (
                np.bincount(stem_ids, clean_counts[span_ids]) + 1
            )
            np.maximum.at(odds, span_ids, stem_odds[stem_ids])
        return cls(spans, token_ids, sentence_ids, toxic_counts, clean_counts, odds)


def _extract_inner_stems(
    spans: pa.Array, span_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Extract a stem at every byte offset, since words can start anywhere in unspaced text."""
    data, offsets = arrays.flatten_text_bytes(spans)
    stem_counts = np.diff(offsets)[span_ids] - _INNER_STEM_BYTES + 1
    byte_windows = arrays.sliding_uint64_view(data, "<")[
        arrays.concat_ranges(offsets[span_ids], stem_counts)
    ]
    return np.repeat(span_ids, stem_counts), pa.array(
        byte_windows % 256**_INNER_STEM_BYTES
    )


def _train(
    texts: pa.Array, is_toxic: np.ndarray, landmarks: int, seed: int
) -> ToxicityModel:
    """Train a phrase SVM on toxic sentences explained by a phrase, and a word SVM on the rest."""
    vocabulary, token_ids, offsets = _normalize_words(texts)
    arrays.release_memory()
    sentence_ids = arrays.owners(np.diff(offsets)).astype(np.int32)
    bags = _Bags.of(vocabulary, token_ids, sentence_ids, is_toxic)
    word_odds = np.zeros(len(texts))
    np.maximum.at(word_odds, bags.sentence, bags.odds[bags.numbers])
    boundary_filter, phrase_sentence_ids = phrases.find_toxic_phrase_candidates(
        vocabulary, token_ids, offsets, is_toxic, word_odds
    )
    has_toxic_phrase = np.isin(np.arange(len(texts)), phrase_sentence_ids)
    model = _train_svm(bags, is_toxic & ~has_toxic_phrase, landmarks, seed)
    if not len(phrase_sentence_ids):
        return model

    # Few clean n-grams pass the boundary filter, so also use each clean sentence's first bigram.
    starts, ngrams = boundary_filter.find(vocabulary, token_ids, offsets)
    clean_starts = offsets[:-1][~is_toxic & (np.diff(offsets) >= 2)]
    ngrams = pa.concat_arrays(
        [ngrams, phrases.build_ngrams(vocabulary, token_ids, clean_starts, 2)]
    )
    ngrams = ngrams.dictionary_encode()
    ngram_sentence_ids = sentence_ids[np.append(starts, clean_starts)]
    bags = _Bags.of(
        ngrams.dictionary, ngrams.indices.to_numpy(), ngram_sentence_ids, is_toxic
    )
    phrase_model = replace(
        _train_svm(bags, has_toxic_phrase, landmarks, seed), splits=None
    )
    return (
        replace(model, phrase_machine=phrase_model, phrase_ends=boundary_filter)
        if phrase_model.decision
        else model
    )


def _train_svm(
    bags: _Bags, is_toxic: np.ndarray, landmarks: int, seed: int
) -> ToxicityModel:
    """Train by alternating between witness selection, hard negative mining and SVM fitting.

    A witness is the highest-scoring candidate span in a toxic sentence. The Nystrom landmarks are
    the most frequent witnesses and the hardest negatives.
    """
    spans, span_ids, sentence_ids, toxic_counts, clean_counts, odds = bags
    # Tolerate label noise: a few mislabelled sentences must not mark a toxic word as clean.
    is_clean = (clean_counts >= toxic_counts) | (clean_counts > 0) & (odds < 3)
    is_candidate = is_toxic[sentence_ids] & ~is_clean[span_ids]
    candidate_ids = span_ids[is_candidate]
    bag_ids = sentence_ids[is_candidate]
    clean_ids = np.flatnonzero(is_clean)
    if not len(candidate_ids) or not len(clean_ids):
        return ToxicityModel()

    rng = np.random.default_rng(seed)
    margins = np.where(is_clean, clean_counts, odds)
    negative_ids = clean_ids[:0]
    for _ in range(_WITNESS_PASSES):
        order = np.lexsort((-margins[candidate_ids], bag_ids))
        bag_witnesses = candidate_ids[order][arrays.run_start_mask(bag_ids[order])]
        witnesses, witness_counts = np.unique(bag_witnesses, return_counts=True)
        witnesses = witnesses[np.argsort(-witness_counts, kind="stable")]
        hard_negative_ids = clean_ids[np.argsort(-margins[clean_ids], kind="stable")]
        arrays.release_memory()
        feature_map = Nystrom(
            spans.take(
                np.append(witnesses[: landmarks // 2], hard_negative_ids)[:landmarks]
            )
        )

        witness_weights = np.minimum(odds[witnesses], 8) ** 2 / 16
        augment_indices = np.repeat(
            np.arange(len(witnesses)), np.minimum(odds[witnesses], 8).astype(int)
        )
        augmented_spans = _insert_random_letter(
            spans.take(witnesses[augment_indices]), rng
        )
        positive_features = feature_map.features(
            pa.concat_arrays([spans.take(witnesses), augmented_spans])
        )
        features = np.concatenate(
            [positive_features, feature_map.features(spans.take(negative_ids))]
        )
        for _ in range(_MINING_PASSES):
            hard_negative_ids = clean_ids[
                np.argsort(-margins[clean_ids], kind="stable")[:_NEGATIVES_PER_PASS]
            ]
            new_negative_ids = np.setdiff1d(hard_negative_ids, negative_ids)
            negative_ids = np.append(negative_ids, new_negative_ids)
            features = np.concatenate(
                [features, feature_map.features(spans.take(new_negative_ids))]
            )
            costs = np.concatenate(
                [
                    witness_weights,
                    witness_weights[augment_indices] / 16,
                    clean_counts[negative_ids].clip(1, 16),
                ]
            )
            labels = np.repeat([1.0, -1.0], [len(positive_features), len(negative_ids)])
            weights, bias = _solve_svm(features, labels, _SVM_COST * costs)
            model = ToxicityModel(feature_map.linear(weights), bias)
            margins = model.margins(spans)
        del feature_map, features, positive_features
    toxic_spans = spans.take(witnesses[margins[witnesses] > 0])
    return replace(model, splits=SplitWords.of(toxic_spans, spans.take(clean_ids)))


def _fit_calibration_curve(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Minimize log loss with a small L2 penalty towards `prior`, by majorization-minimization."""
    hessian_bound = features.T @ features / 4 + _CALIBRATION_PENALTY * np.eye(
        len(prior)
    )
    inverse_bound = np.linalg.inv(hessian_bound)
    coefficients = prior
    for _ in range(3000):
        errors = arrays.sigmoid(features @ coefficients) - labels
        coefficients = coefficients - inverse_bound @ (
            errors @ features + _CALIBRATION_PENALTY * (coefficients - prior)
        )
    return tuple(coefficients.tolist())


def _insert_random_letter(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert a random letter into each word, to make the model robust to obfuscated spellings."""
    augmented = []
    for word in words.to_pylist():
        position = rng.integers(len(word) + 1)
        augmented.append(
            word[:position] + string.ascii_lowercase[rng.integers(26)] + word[position:]
        )
    return pa.array(augmented, pa.string())


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimize ||w||^2 plus the weighted squared hinge loss, by Newton's method in the primal."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= labels[:, None]

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(50):
        is_support = signed_features @ weights < 1
        hessian = np.eye(len(weights))
        for chunk in np.array_split(np.flatnonzero(is_support), 8):
            scaled = signed_features[chunk] * np.sqrt(costs[chunk, None])
            hessian += scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, (costs * is_support) @ signed_features) - weights
        )
        while np.abs(step).max() > 1e-6 and compute_loss(weights + step) > compute_loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights += step
    return weights[:-1], float(weights[-1])
