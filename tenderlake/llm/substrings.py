"""Remove repeated passages from a corpus using one FM-index per shard.

Searching every shard for every document would be quadratic, so the corpus is sharded by content.
The anchor (minimizer) of a word window is its minimum n-gram hash, and a segment is a run of
consecutive windows with the same anchor. Identical windows have the same anchor, so all occurrences
of a window land in the same shard. Each shard indexes its segments, queries the index with them,
and reports the positions where the matching statistics reach the window length.

Three optimisations limit shard size and skew. Segments with a unique anchor cannot repeat and are
filtered out. Segments are deduplicated by anchor and content hash before indexing and querying.
Segments with a hot anchor (one shared by too many distinct segments) are resegmented using longer
anchors.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    pmod,
    split,
    struct,
    xxhash64,
)

from tenderlake.llm import arrays, corpus
from tenderlake.llm.arrays import Batches, TokenizedTexts
from tenderlake.llm.fm_index import FMIndex
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.sources.workspace import StageFn, materialize, staging

ANCHOR_WORDS = 8
SHARD_WORDS = 400_000
HOT_ANCHOR_THRESHOLD = 512

_SEGMENT_FIELDS = "start int, length int, anchor bigint, content bigint"
_SEGMENTS_SCHEMA = f"doc {corpus.DOC_KEY_SCHEMA}, {_SEGMENT_FIELDS}"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = SHARD_WORDS,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, both within and across documents. Duplicates are detected on the original input.

    Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `n_removed`, `removed`
    (zero-based word spans) and `kept_text` (the remaining words, joined by single spaces). Nothing
    is removed from null, empty or short texts. Duplicate rows count as separate occurrences, so
    all of their windows are removed.

    `shard_words` is the target number of words per index. Anchors with more than
    `hot_anchor_threshold` distinct segments are redistributed across shards using longer anchors.
    Neither setting affects the result.
    """
    if window < 1 or hot_anchor_threshold < 1:
        raise ValueError(
            "a window has at least one word, and an anchor room for one segment"
        )
    with staging() as stage:
        texts = corpus.select_keyed_texts(docs)
        segments = stage(
            texts.mapInArrow(
                partial(_split_into_segments, window, ANCHOR_WORDS), _SEGMENTS_SCHEMA
            )
        )
        shared_anchors = stage(_find_frequent_anchors(1, segments))
        candidates = stage(segments.join(shared_anchors, "anchor", "left_semi"))
        distinct_segments = stage(
            _deduplicate_segments(docs, candidates, hot_anchor_threshold, stage)
        )
        repeats = stage(
            _find_repeated_spans(
                distinct_segments, window, shard_words, hot_anchor_threshold, stage
            )
        )
        spans = candidates.join(repeats, ["anchor", "content"]).select(
            "doc",
            (col("start") + col("offset")).alias("start"),
            col("words").alias("length"),
        )
        spans = materialize(_collect_spans_per_document(spans))
    schema = f"doc {corpus.DOC_KEY_SCHEMA}, n_words long, n_removed long, removed {_SPANS_SCHEMA}, text string"
    cleaned = corpus.join_texts(docs, spans, "left").mapInArrow(_remove_spans, schema)
    return cleaned.select(
        "doc.*", "n_words", "n_removed", "removed", cleaned.text.alias("kept_text")
    )


def _find_frequent_anchors(threshold: int, segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .count()
        .filter(col("count") > threshold)
        .select("anchor")
    )


def _collect_spans_per_document(spans: DataFrame, *extra_cols: str) -> DataFrame:
    span = struct("start", "length", *extra_cols)
    return spans.groupBy("doc").agg(collect_set(span).alias("spans"))


def _deduplicate_segments(
    docs: DataFrame, segments: DataFrame, hot_anchor_threshold: int, stage: StageFn
) -> DataFrame:
    """Return distinct segments with their `text`, count (`copies`) and hot flag (`crowded`)."""
    distinct = segments.groupBy("anchor", "content").agg(
        count("*").alias("copies"),
        F.min(struct("doc", "start", "length")).alias("first"),
    )
    distinct = distinct.select("anchor", "content", "copies", "first.*")
    flagged = _flag_hot_anchors(distinct, hot_anchor_threshold, stage)
    spans_by_doc = _collect_spans_per_document(
        flagged, "anchor", "content", "copies", "crowded"
    )
    schema = "length int, anchor long, content long, copies long, crowded boolean, text string"
    return corpus.join_texts(docs, spans_by_doc).mapInArrow(_extract_span_texts, schema)


def _flag_hot_anchors(
    segments: DataFrame, hot_anchor_threshold: int, stage: StageFn
) -> DataFrame:
    segments = stage(segments)
    hot_anchors = _find_frequent_anchors(hot_anchor_threshold, segments).withColumn(
        "crowded", lit(True)
    )
    return segments.join(stage(hot_anchors), "anchor", "left").fillna(
        {"crowded": False}
    )


def _find_repeated_spans(
    segments: DataFrame,
    window: int,
    shard_words: int,
    hot_anchor_threshold: int,
    stage: StageFn,
) -> DataFrame:
    """Return the repeated spans in each segment as an `offset` and a length in `words`.

    A hot anchor would skew its shard, so its segments are split the same way as documents, tripling
    the anchor length until no anchor is hot. An anchor as long as the window is never hot.
    Identical windows still land in the same shard, and matches in subsegments are mapped back to
    their parent segments.
    """
    levels = [segments]
    splits = []
    anchor_words = ANCHOR_WORDS
    while anchor_words < window and not levels[-1].filter("crowded").isEmpty():
        anchor_words *= 3
        splits.append(
            stage(_resegment(levels[-1].filter("crowded"), window, anchor_words))
        )
        levels[-1] = levels[-1].filter(~col("crowded"))
        subsegments = splits[-1].groupBy("anchor", "content", "length", "text")
        subsegments = subsegments.agg(F.sum("copies").alias("copies"))
        levels.append(_flag_hot_anchors(subsegments, hot_anchor_threshold, stage))
    direct_matches = stage(
        _search_shards(reduce(DataFrame.unionByName, levels), window, shard_words)
    )
    matches = direct_matches
    for subsegments in reversed(splits):
        offset = col("start") + col("offset")
        parent_matches = subsegments.join(matches, ["anchor", "content"]).select(
            "whole.*", offset, "words"
        )
        matches = direct_matches.union(parent_matches)
    return matches


def _resegment(segments: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return subsegments, each with its `text` and its parent's key (`whole`) and `copies`."""
    parent_key = struct("anchor", "content").alias("whole")
    texts = segments.select(struct(parent_key, "copies", "text").alias("doc"), "text")
    schema = f"doc {dict(texts.dtypes)['doc']}, {_SEGMENT_FIELDS}"
    subsegments = texts.mapInArrow(
        partial(_split_into_segments, window, anchor_words), schema
    )
    words = F.slice(split("text", " "), col("start") + 1, col("length"))
    return (
        subsegments.select("*", "doc.*")
        .drop("doc")
        .withColumn("text", array_join(words, " "))
    )


def _search_shards(segments: DataFrame, window: int, shard_words: int) -> DataFrame:
    total_words = segments.agg(F.sum("length")).first()[0] or 0
    n_shards = max(
        shuffle_partitions(segments.sparkSession), total_words // shard_words + 1
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, window)

    return (
        segments.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            search_shard, "anchor bigint, content bigint, offset int, words int"
        )
    )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    words = TokenizedTexts(shard["text"].combine_chunks())
    symbols = words.strings().dictionary_encode().indices.to_numpy()
    # Duplicate segments are indexed only once, so a single match already counts as a repeat.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    index = FMIndex(symbols, words.offsets)
    lengths = index.matching_statistics(symbols, words.offsets, min_occurrences)
    starts = np.flatnonzero(lengths >= window)
    starts = starts[arrays.run_start_mask(starts + lengths[starts])]
    segment_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    matches = shard.select(["anchor", "content"]).take(segment_indices)
    matches = matches.append_column(
        "offset", pa.array(starts - words.offsets[segment_indices], pa.int32())
    )
    return matches.append_column("words", pa.array(lengths[starts], pa.int32()))


def _sliding_window_min(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window and the position of its first occurrence."""
    positions = np.arange(len(values), dtype=np.int32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_size += step
    return values, positions


def _split_into_segments(window: int, anchor_words: int, batches: Batches) -> Batches:
    """Split texts into segments of consecutive windows that share an anchor.

    Each window in a segment has the anchor at a different offset, so the windows are all distinct.
    """
    anchor_words = min(anchor_words, window)
    for batch in arrays.split_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, windows_per_text = words.windows(window)
        ngram_hashes = words.span_hashes(
            np.arange(len(words) - anchor_words + 1), anchor_words
        )
        anchors, positions = _sliding_window_min(
            ngram_hashes, window - anchor_words + 1
        )
        first_windows = np.flatnonzero(arrays.run_start_mask(positions[starts]))
        lengths = np.diff(first_windows, append=len(starts)) + window - 1
        rows = arrays.owners(windows_per_text)[first_windows]
        starts = starts[first_windows]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "start": pa.array(starts - words.offsets[rows], pa.int32()),
                "length": pa.array(lengths, pa.int32()),
                "anchor": anchors[starts].view(np.int64),
                "content": words.span_hashes(starts, lengths).view(np.int64),
            }
        )


def _locate_spans(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first word index and length of each span in the `spans` column."""
    rows = arrays.owners(pc.list_value_length(batch["spans"]).fill_null(0).to_numpy())
    spans = batch["spans"].flatten()
    starts = words.offsets[rows] + spans.field("start").to_numpy()
    return rows, starts, spans.field("length").to_numpy()


def _deduplicate_batches(batches: Batches) -> Batches:
    seen = set()
    for batch in batches:
        row_by_key = {
            tuple(doc.values()): row for row, doc in enumerate(batch["doc"].to_pylist())
        }
        new_rows = [row for doc_key, row in row_by_key.items() if doc_key not in seen]
        seen.update(row_by_key)
        if new_rows:
            yield batch.take(new_rows)


def _extract_span_texts(batches: Batches) -> Batches:
    for batch in _deduplicate_batches(arrays.split_batches(batches)):
        words = TokenizedTexts(batch["text"])
        _, starts, lengths = _locate_spans(batch, words)
        span_words = words.strings().take(arrays.concat_ranges(starts, lengths))
        text = pc.binary_join(
            arrays.to_list_array(arrays.sizes_to_offsets(lengths), span_words), " "
        )
        segments = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
        yield segments.drop_columns("start").append_column("text", text)


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches):
        words = TokenizedTexts(batch["text"])
        _, starts, lengths = _locate_spans(batch, words)
        is_removed = np.zeros(len(words), dtype=bool)
        is_removed[arrays.concat_ranges(starts, lengths)] = True
        n_removed = arrays.segmented_sum(is_removed, words.offsets)
        remaining_offsets = arrays.sizes_to_offsets(words.per_text - n_removed)
        remaining_words = arrays.to_list_array(
            remaining_offsets, words.strings().filter(~is_removed)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_words": words.per_text,
                "n_removed": n_removed,
                "removed": _marked_spans_per_text(is_removed, words.offsets),
                "text": pc.binary_join(remaining_words, " "),
            }
        )


def _marked_spans_per_text(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    boundaries = np.union1d(np.flatnonzero(arrays.run_start_mask(mask)), offsets)
    is_marked = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_marked]
    lengths = np.diff(boundaries)[is_marked]
    span_offsets = np.searchsorted(starts, offsets)
    starts = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
    fields = [pa.array(starts, pa.int32()), pa.array(lengths, pa.int32())]
    return arrays.to_list_array(
        span_offsets, pa.StructArray.from_arrays(fields, ["start", "length"])
    )
