"""Baseline language model scoring using a unigram model with add-one smoothing."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tenderlake.llm import arrays, corpus
from tenderlake.llm.arrays import Batches, TokenizedTexts
from tenderlake.sources.workspace import materialize, staging

COMMON_WORDS = 500_000
COMMON_WORD_BYTES = 32

_SLICE_BYTES = 4 << 20
_TOKEN_COUNTS_TYPE = "array<struct<value: string, times: long>>"


def score_unigram(
    docs: DataFrame, training_docs: DataFrame, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Score `docs` using the token counts of `training_docs`.

    Each text is tokenized into words, with A-Z lower-cased, plus one end token. A token with count
    c has probability (c + 1) / (N + V + 1), for N training tokens and a vocabulary of size V.

    Returns one row per input row: `doc_id`, `text_hash`, `n_tokens`, `n_known` (tokens with c > 0),
    `train_tokens` (N) and `log10_probability`. Null and empty texts contain only the end token. If
    the training set is empty, every probability is 1. Training rows are not deduplicated.

    Up to `max_common_words` short, frequent words are broadcast. The rest are looked up by a join,
    once per document, so vocabulary size is unbounded and frequent words do not skew the join.
    """
    with staging() as stage:
        counts_df = training_docs.select(corpus.text().alias("text")).mapInArrow(
            _count_tokens, "word string, count long"
        )
        counts_df = stage(counts_df.groupBy("word").agg(F.sum("count").alias("count")))
        is_end_token = col("word") == ""
        totals_df = counts_df.agg(
            F.sum("count"), count("*"), F.max(when(is_end_token, col("count")))
        )
        train_tokens, vocab_size, end_count = (
            total or 0 for total in totals_df.first()
        )
        short_words_df = counts_df.filter(octet_length("word") <= COMMON_WORD_BYTES)
        common_counts = (
            corpus.select_most_frequent(short_words_df, max_common_words)
            .toArrow()
            .combine_chunks()
        )
        score_batches = partial(
            _score_common_words, docs.sparkSession.sparkContext.broadcast(common_counts)
        )
        schema = f"doc {corpus.DOC_KEY_SCHEMA}, words long, known long, logs double, rare {_TOKEN_COUNTS_TYPE}"
        scored_df = corpus.select_keyed_texts(docs).mapInArrow(score_batches, schema)
        scored_df = stage(scored_df.withColumn("row", monotonically_increasing_id()))
        rare_log_count_sum = F.sum(col("times") * log10(col("count") + 1)).alias(
            "more_logs"
        )
        rare_scores_df = (
            scored_df.select("row", inline("rare").alias("word", "times"))
            .join(counts_df.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(F.sum("times").alias("more"), rare_log_count_sum)
        )
        n_tokens = col("words") + 1
        log_count_sum = (
            col("logs") + coalesce("more_logs", lit(0.0)) + math.log10(end_count + 1)
        )
        return materialize(
            scored_df.join(rare_scores_df, "row", "left").select(
                "doc.*",
                n_tokens.alias("n_tokens"),
                (col("known") + coalesce("more", lit(0)) + int(end_count > 0)).alias(
                    "n_known"
                ),
                lit(train_tokens).cast("long").alias("train_tokens"),
                (
                    log_count_sum - n_tokens * math.log10(train_tokens + vocab_size + 1)
                ).alias("log10_probability"),
            )
        )


def _count_tokens(batches: Batches) -> Batches:
    """Count tokens per batch, representing the end token as an empty string."""
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        token_counts = (
            TokenizedTexts(batch["text"], lower_case=True).strings().value_counts()
        )
        yield pa.record_batch(token_counts.flatten(), ["word", "count"])
        yield pa.record_batch({"word": [""], "count": [len(batch)]})


def _score_common_words(common: Broadcast, batches: Batches) -> Batches:
    log_counts = np.append(np.log10(common.value["count"].to_numpy() + 1), 0)
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        tokens = TokenizedTexts(batch["text"], lower_case=True)
        token_strings = tokens.strings()
        token_ids = (
            pc.index_in(token_strings, common.value["word"]).fill_null(-1).to_numpy()
        )
        known_counts = arrays.segmented_sum(token_ids >= 0, tokens.offsets)
        rare_offsets = arrays.sizes_to_offsets(tokens.per_text - known_counts)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "words": tokens.per_text,
                "known": known_counts,
                "logs": arrays.segmented_sum(log_counts[token_ids], tokens.offsets),
                "rare": arrays.segmented_value_counts(
                    rare_offsets, token_strings.filter(token_ids < 0)
                ),
            }
        )
