"""Exact deduplication by chunk manifest, using only built-in DataFrame functions.

Each text is split with content-defined chunking, and each distinct chunk is assigned an ID. A
text's manifest (the `recipe` column) is its ordered list of chunk IDs. Hash collisions are resolved
by comparing chunk bytes, so equal manifests guarantee equal texts for any hash function. Chunks are
shuffled once for that comparison, after map-side deduplication. Later stages shuffle only the
compact manifests.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderlake.llm import corpus
from tenderlake.operators.joins import with_group_aggregates
from tenderlake.sources.workspace import materialize, staging

CHUNK_WORDS = 256
MAX_CHUNK_CHARACTERS = 16_384

# Matches any run of ASCII whitespace other than a single space.
_UNNORMALIZED_WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    chunk_hash: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: `doc_id`, `text_hash`, `keep_id` (the group's lowest ID),
    `group_size`, `kept`, `text_sha256` (of the normalized text) and `n_chunks`. Null and empty
    texts form one group. Duplicate rows each count towards `group_size` and have the same `kept`
    value. A null ID is kept only if its group has no non-null ID.

    `chunk_words` is the mean chunk length in words. Neither it nor `chunk_hash` affects grouping.
    """
    with staging() as stage:
        chunks = stage(
            _chunks(docs, chunk_words).withColumn("hash", chunk_hash(col("chunk")))
        )
        resolved = chunks.join(
            stage(_resolve_hash_collisions(chunks)), ["hash", "chunk"], "left"
        )
        manifests = materialize(_build_chunk_manifests(resolved))
    groups = with_group_aggregates(
        manifests, "recipe", "row", keep_id=F.min("doc.doc_id"), group_size=count("*")
    )
    return groups.select(
        "doc.*",
        "keep_id",
        "group_size",
        col("doc.doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
        size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the lowest ID in each group."""
    return corpus.deduplicate_docs(docs, find_exact_duplicates(docs, chunk_words))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` once for `body`, so Catalyst does not re-evaluate it per array element."""
    return transform(array(value), body)[0]


def content_defined_chunks(text: Column, chunk_words: int = CHUNK_WORDS) -> Column:
    """Split `text` into one or more chunks that concatenate back to the original.

    A boundary falls between two words when the pair's hash is a multiple of `chunk_words`, so an
    edit affects only nearby chunks. Chunks longer than `MAX_CHUNK_CHARACTERS` are split further at
    fixed intervals.
    """

    def split_into_chunks(words: Column) -> Column:
        def is_boundary(position: Column) -> Column:
            pair_hash = F.hash(get(words, position - 1), get(words, position))
            return (
                (pair_hash % chunk_words == 0)
                | (position == 0)
                | (position == size(words))
            )

        def split_at(boundaries: Column) -> Column:
            def build_chunk(end: Column, index: Column) -> Column:
                start = boundaries[index]
                joined = array_join(F.slice(words, start + 1, end - start), " ")
                return concat(when(index > 0, " ").otherwise(""), joined)

            return transform(F.slice(boundaries, 2, size(boundaries)), build_chunk)

        return _let(F.filter(sequence(lit(0), size(words)), is_boundary), split_at)

    def split_oversized(chunk: Column) -> Column:
        parts = regexp_extract_all(chunk, lit(f"(?s).{{1,{MAX_CHUNK_CHARACTERS}}}"), 0)
        return when(octet_length(chunk) > MAX_CHUNK_CHARACTERS, parts).otherwise(
            array(chunk)
        )

    return flatten(
        transform(_let(split(text, " "), split_into_chunks), split_oversized)
    )


def _chunks(docs: DataFrame, chunk_words: int) -> DataFrame:
    """Return one row per chunk. The input row ID, `row`, is stable only once materialized."""
    normalized = regexp_replace(corpus.text(), _UNNORMALIZED_WHITE_SPACE, " ")
    texts = docs.select(corpus.build_doc_key().alias("doc"), normalized.alias("text"))
    chunked = texts.select(
        monotonically_increasing_id().alias("row"),
        struct("doc", sha2("text", 256).alias("text_sha256")).alias("about"),
        content_defined_chunks(col("text"), chunk_words).alias("chunks"),
    )
    chunks = chunked.select(
        "row", "about", posexplode_outer("chunks").alias("place", "chunk")
    )
    return chunks.withColumn("about", when(col("place") == 0, col("about")))


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Assign a `variant` from 1 to each chunk whose hash collides with a lower-sorting chunk."""
    by_hash = chunks.groupBy("hash").agg(
        sort_array(collect_set("chunk")).alias("contents")
    )
    variants = by_hash.select("hash", posexplode("contents").alias("variant", "chunk"))
    return variants.filter(col("variant") > 0)


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    chunk_id = struct("hash", coalesce("variant", lit(0)).alias("variant"))
    entries = sort_array(collect_list(struct("place", chunk_id.alias("identifier"))))
    manifests = chunks.groupBy("row").agg(
        entries["identifier"].alias("recipe"),
        first("about", ignorenulls=True).alias("about"),
    )
    return manifests.select("row", "recipe", "about.*")
