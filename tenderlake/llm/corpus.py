"""Helpers for keying, filtering and sampling the documents in a corpus."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tenderlake.operators import joins
from tenderlake.sources.workspace import materialize

DOC_KEY_SCHEMA = "struct<doc_id: bigint, text_hash: bigint>"


def read(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `directory`."""
    return spark.read.parquet(f"{directory}/{table}.parquet")


def text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def build_doc_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same ID."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's join key (`doc`) and `text`."""
    return docs.select(build_doc_key().alias("doc"), text().alias("text"))


def join_texts(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow rows to the texts on `doc`, using a shuffle hash join to avoid sorting texts."""
    return select_keyed_texts(docs).join(annotations.hint("shuffle_hash"), "doc", how)


def fetch_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Like `join_texts`, but for materialized, fixed-width rows.

    If `keys` is small enough, it is broadcast to avoid shuffling the texts.
    """
    return select_keyed_texts(docs).join(_with_join_hint(keys), "doc")


def _with_join_hint(keys: DataFrame) -> DataFrame:
    """Hint materialized, fixed-width rows as a join's build side, broadcast if small enough."""
    return keys.hint(
        "broadcast" if keys.count() <= joins.MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(build_doc_key().alias("doc"), struct("*").alias("row"))


def _select_doc_keys(results: DataFrame) -> DataFrame:
    return results.select(struct("doc_id", "text_hash").alias("doc"))


def exclude_docs(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Anti-join `docs` against `results` on `doc_id` and `text_hash`."""
    return (
        _pack_rows(docs)
        .join(_select_doc_keys(results), "doc", "left_anti")
        .select("row.*")
    )


def deduplicate_docs(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row of `docs` for each (`doc_id`, `text_hash`) marked `kept` in `results`.

    `results` must have one row per row of `docs`. Only the keys of dropped or duplicated documents
    are joined, and only the duplicated rows are sorted.
    """
    key_counts = results.groupBy("doc_id", "text_hash", "kept").count()
    flagged = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    rows = _pack_rows(docs).join(
        _with_join_hint(_select_doc_keys(flagged)), "doc", "left_anti"
    )
    if not (duplicate_keys := _select_doc_keys(flagged.filter("kept"))).isEmpty():
        tiebreaker = to_json(col("row").dropFields("text"))
        row_num = row_number().over(Window.partitionBy("doc").orderBy(tiebreaker))
        duplicates = _pack_rows(docs).join(
            _with_join_hint(duplicate_keys), "doc", "left_semi"
        )
        rows = rows.union(
            duplicates.withColumn("place", row_num).filter("place = 1").drop("place")
        )
    return rows.select("row.*")


def fold(num_folds: int) -> Column:
    """Assign each document a holdout fold: the CRC-32 of its ID string, modulo `num_folds`."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def sample_per_label(df: DataFrame, key: str, limits: Mapping[int, int]) -> DataFrame:
    """Sample up to `limits[label]` rows per `label`, taking those with the lowest `key` hashes.

    Rows are prefiltered by hash, so only about twice the limit is sorted regardless of input size.
    """
    df = df.filter(col("label").isin(*limits))
    label_counts = dict(df.groupBy("label").count().collect())
    uniform = xxhash64(key) / 2.0**64 + 0.5
    sample = df.limit(0)
    for label, count in sorted(label_counts.items()):
        candidates = df.filter(
            (col("label") == label) & (uniform <= 2 * (limits[label] + 20) / count)
        )
        sample = sample.union(candidates.orderBy(uniform, key).limit(limits[label]))
    return sample


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, docs_per_label: int
) -> DataFrame:
    """Return `text` and `label` for up to `docs_per_label` documents per label (0 and 1).

    `labels` has `doc_id` and `label` columns. Null, unmatched and conflicting labels are ignored.
    If several texts share an ID, the first in sort order is used.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"),
            F.max("label").cast("int").alias("top"),
        )
        .filter(col("label") == col("top"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = sample_per_label(
        valid_labels, "doc_id", {0: docs_per_label, 1: docs_per_label}
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return (
        texts.groupBy("doc_id", "label").agg(F.min(text()).alias("text")).drop("doc_id")
    )


def select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Select up to `max_rows` rows with the highest `count`, using a histogram to avoid a sort."""
    bucket = floor(4 * log2("count"))
    running_total, min_bucket = 0, None
    for bucket_id, size in sorted(
        counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        running_total += size
        if running_total <= max_rows:
            min_bucket = bucket_id
    return counts.filter(bucket >= lit(min_bucket))
