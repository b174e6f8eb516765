"""Pipeline that turns raw documents into token shards for training.

Removes toxic documents, then near-duplicates, then documents contaminated with benchmark text.
The rest are resampled to target source weights and written as token ids in interleaved order.
Each stage's output is materialized as Parquet to avoid recomputation.

Every stage accepts any DataFrame with the `documents` columns. Null and empty texts pass the
filters and encode to a single end-of-text token. A null id or source is treated as a regular
value. The second stage deduplicates repeated rows. Extra columns pass through, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tenderlake.llm import corpus, mixing, queries
from tenderlake.llm.decontamination import drop_contaminated
from tenderlake.llm.near_duplicates import drop_near_duplicates
from tenderlake.llm.toxicity import drop_toxic
from tenderlake.sources.workspace import (
    SMALL_ARROW_BATCHES,
    materialize,
    set_defaults,
    staging,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in `sf_dir`.

    Texts of any length are scored by their most toxic words. The drop threshold is inclusive.
    """
    # Scoring is lazy and runs when the caller writes the result, so this config must stay set.
    set_defaults(spark, SMALL_ARROW_BATCHES)
    return drop_toxic(
        docs, queries.build_toxicity_model(spark, sf_dir), queries.TOXIC_FROM
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster.

    Documents match at a similarity of at least 0.8 over five-word shingles, without truncation.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`.

    A document is dropped if benchmark 13-grams cover at least 5% of the words in its full text.
    """
    return drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark"), window=13, min_percent=5
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights proportional to the square root of their size.

    Large sources are downsampled and small ones upsampled, preserving the total row count. Each
    document counts as one sample regardless of length. Ties are broken by source name.
    """
    return mixing.mix(docs, mixing.Mixture.tempered(docs, queries.MIX_EXPONENT))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shards: str | None = None
) -> DataFrame:
    """Write all rows as token shards and return each row's location and checksum.

    Stored rows are unordered, so the sources are interleaved again to get a total order. Texts are
    never truncated or split across shards.
    """
    return queries.write_and_describe_shards(
        mixing.interleave(docs), "position", shards
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, shards: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. `shards` is a new directory for token shards."""
    docs = corpus.read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with staging() as checkpoint:
        for _, transform in upstream_stages:
            docs = checkpoint(transform(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir, shards))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("shards", help="new folder for the token shards")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    written = run(session, options.data, options.shards)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
