"""Predefined corpus queries. Each applies one operator to the full `documents` table in a folder.

The folder also contains `labels` (`doc_id`, `quality`, `toxic`), `benchmark` (`item_id`, `text`)
and, for clustering, `embeddings` (`vec_id`, `embedding`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    exists,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tenderlake.llm import corpus, mixing
from tenderlake.llm.clustering import cluster_vectors
from tenderlake.llm.collocations import mine_collocations
from tenderlake.llm.credentials import scan_secrets
from tenderlake.llm.decontamination import find_contamination
from tenderlake.llm.exact_duplicates import find_exact_duplicates
from tenderlake.llm.licenses import scan_licenses
from tenderlake.llm.near_duplicates import find_near_duplicates
from tenderlake.llm.ppm import PpmModel
from tenderlake.llm.quality import QualityModel, score_quality
from tenderlake.llm.secret_patterns import BASE_RULES, RULES
from tenderlake.llm.substrings import remove_repeated_passages
from tenderlake.llm.token_files import read_tokens, write_tokens
from tenderlake.llm.tokenizing import Encoder
from tenderlake.llm.toxicity import ToxicityModel, score_toxicity
from tenderlake.llm.unigram import score_unigram
from tenderlake.sources.workspace import make_temp_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
MIX_EXPONENT = 0.5
TOXIC_FROM = 0.7


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word spans and return removal counts and a hash of each cleaned text."""
    cleaned = remove_repeated_passages(
        corpus.read(spark, folder, "documents"), window=35
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", "n_removed", digest, size("removed").alias("n_spans")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses, with notice positions and wording changes as JSON."""
    return scan_licenses(corpus.read(spark, folder, "documents")).select(
        "doc_id",
        size("notices").alias("n_notices"),
        array_join("licenses", ",").alias("licenses"),
        exists("notices", lambda notice: size(notice.changes) > 0).alias("reworded"),
        to_json("notices").alias("notices"),
    )


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards in `doc_id` order, then read them back and summarize each document."""
    return write_and_describe_shards(corpus.read(spark, folder, "documents"), "doc_id")


def write_and_describe_shards(
    docs: DataFrame,
    order_by: str,
    shards: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards and return each document's offset, token count and checksum.

    `shards` is the output directory and defaults to a new one under `spark.checkpoint.dir`. The
    tokenizer is loaded from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    shards = shards or make_temp_path(spark, "tokens")
    write_tokens(docs, shards, Encoder.load(spark, tokenizer_path), END_ID, order_by)
    return read_tokens(spark, shards).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to mixture slots, weighting each source by the square root of its size."""
    docs = corpus.read(spark, folder, "documents")
    return mixing.build_mixture_schedule(
        docs, mixing.Mixture.tempered(docs, MIX_EXPONENT)
    ).drop("row")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained on two thirds of the labels."""
    docs = corpus.read(spark, folder, "documents")
    model = QualityModel.fit(docs, _load_training_labels(spark, folder, "quality"))
    return _scores_to_predictions(score_quality(docs, model), 0.5)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = corpus.read(spark, folder, "documents")
    return find_near_duplicates(docs, shingle_words=3, similarity=0.85).drop(
        "text_hash"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace."""
    groups = find_exact_duplicates(corpus.read(spark, folder, "documents"))
    return groups.drop("text_hash", "n_chunks")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity with a model trained on two thirds of the labels."""
    docs = corpus.read(spark, folder, "documents")
    return _scores_to_predictions(
        score_toxicity(docs, build_toxicity_model(spark, folder)), TOXIC_FROM
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's documents, excluding held-out labels."""
    docs = corpus.read(spark, folder, "documents")
    return ToxicityModel.fit_documents(
        docs, _load_training_labels(spark, folder, "toxic")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination and hash the matching item ids."""
    docs, items = (
        corpus.read(spark, folder, table) for table in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, items, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score texts with a PPM model and a unigram baseline, trained on six of seven folds."""
    docs = corpus.read(spark, folder, "documents")
    held_out = corpus.fold(7) == 2
    train_docs = docs.filter(~held_out)
    join_key = struct("doc_id", "text_hash").alias("doc")
    ppm_scores = PpmModel.fit(train_docs).score(docs).groupBy(join_key)
    ppm_scores = ppm_scores.agg(
        F.min("log10_probability").alias("score"),
        F.max(col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )
    return (
        score_unigram(docs, train_docs)
        .select("*", join_key)
        .join(ppm_scores, "doc")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            col("log10_probability").alias("base_score"),
            "score",
            "bits_per_byte",
        )
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with inertia metrics and a centroid hash."""
    vectors = corpus.read(spark, folder, "embeddings")
    result = cluster_vectors(
        vectors, clusters=40, dimensions=64, iterations=5, scale=256, seed=2
    )
    inertias = result.inertias()
    cluster = col("cluster")
    centroid_strings = lit(
        [",".join(map(str, centroid)) for centroid in result.centroids]
    )
    return result.assignments.withColumns(
        {
            "cluster_inertia": lit(inertias).cast("array<bigint>")[cluster],
            "inertia": lit(sum(inertias)).cast("bigint"),
            "centroid_sha256": sha2(
                centroid_strings.cast("array<string>")[cluster], 256
            ),
        }
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    collocations = mine_collocations(
        corpus.read(spark, folder, "documents"), min_count=30, max_words=4
    )
    return collocations.best(per_language=2000, fragment_percent=80).select(
        "lang",
        col("rank").cast("bigint"),
        "phrase",
        col("count").alias("a"),
        col("first_count").alias("l"),
        col("rest_count").alias("r"),
        "n",
        "score",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets in each document and flag those unique to its source as likely live.

    Spans from base rules cover the full match, so an assignment includes the variable name.
    """
    docs = corpus.read(spark, folder, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("bigint").alias(f"n_{value}")

    def to_sortable_span(span: Column) -> Column:
        start = when(span.kind.isin(base_kinds), span.match_start).otherwise(span.start)
        rule_position = array_position(lit([rule.kind for rule in RULES]), span.kind)
        return struct(
            start,
            rule_position,
            concat_ws(":", span.kind, start, span.end).alias("text"),
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["text"], ",")

    return scan_secrets(docs, owner="source", repository="doc_id").documents.select(
        "doc_id",
        *(count_spans("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans("verdict", "example"),
        count_spans("verdict", "live"),
        format_spans(filter_spans("verdict", "live")).alias("live_spans"),
    )


QUERIES = (
    substring_dedup,
    license_scan,
    token_output,
    source_mix,
    quality_scores,
    near_dedup,
    exact_dedup,
    toxicity_scores,
    benchmark_overlap,
    language_model_scores,
    embedding_clusters,
    phrase_collocations,
    secret_scan,
)


def _is_held_out() -> Column:
    return corpus.fold(3) == 1


def _load_training_labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    labels = corpus.read(spark, folder, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(kind).alias("label"))


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
