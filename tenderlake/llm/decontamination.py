"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document can contain the window only if
it contains one of the window's rarest shingles (its prefix), so only those are joined. The
shingle's offset in the window determines the window's position in the document. Out-of-bounds
candidates are dropped, and the rest are verified word by word. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008).

The texts are scanned twice, once to count and once to probe, and are never shuffled. A size-capped
Bloom filter discards most of their shingles before the joins. The benchmark can be any size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tenderlake.llm import arrays, corpus
from tenderlake.llm.arrays import Batches, TokenizedTexts
from tenderlake.sources.workspace import StageFn, materialize, staging

SHINGLE_WORDS = 4
MAX_FILTER_WORDS = 1 << 22

# ASCII characters other than letters and digits.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_FILTER_SHIFTS = (40, 46, 52, 58)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    mismatches: int = 0,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    `items` has `item_id` and `text` columns. Tokenization lowercases A-Z and splits on
    non-alphanumeric ASCII characters. A window is `window` consecutive words of an item, or the
    whole item if it is shorter. Up to `mismatches` words may differ, capped so that at least one
    shingle is guaranteed to match.

    Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `n_hit`, `spans` (zero-based
    ranges of matched words), `item_ids` (distinct and sorted) and `contaminated` (true if there are
    hits and they cover at least `min_percent` of the words). Texts and items with no words never
    match. Items with a null ID produce hits but are omitted from `item_ids`. Duplicate items count
    once, and duplicate rows get the same result.
    """
    if window < 1 or mismatches < 0:
        raise ValueError(
            "a window has at least one word, and mismatches cannot be negative"
        )
    with staging() as stage:
        shingles = stage(_build_item_shingles(items, window))
        prefixes = stage(
            _select_prefix_shingles(
                docs, shingles.drop("item_id").distinct(), mismatches, stage
            )
        )
        probe = partial(_generate_probes, _Filter.of(prefixes), window)
        schema = f"doc {corpus.DOC_KEY_SCHEMA}, n_words long, shingle long, place long, around string"
        scanned = stage(corpus.select_keyed_texts(docs).mapInArrow(probe, schema))
        hits = stage(
            _verify_candidates(
                scanned.filter(col("shingle").isNotNull()), prefixes, window
            )
        )
        doc_matches = _merge_hit_spans(hits).join(
            _collect_matched_items(hits, shingles), "doc"
        )
        spans = coalesce("spans", array())
        n_hit = aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        rows = scanned.filter(col("shingle").isNull()).join(doc_matches, "doc", "left")
        return materialize(
            rows.select(
                "doc.*",
                "n_words",
                n_hit.alias("n_hit"),
                spans.alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * rows.n_words)).alias(
                    "contaminated"
                ),
            )
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return the rows of `docs` that are not contaminated."""
    contaminated = find_contamination(docs, items, window, min_percent).filter(
        "contaminated"
    )
    return corpus.exclude_docs(
        docs, materialize(contaminated.select("doc_id", "text_hash"))
    )


@dataclass(frozen=True)
class _Filter:
    """A Bloom filter over shingles, capped at 32 MB. Saturation only adds false positives."""

    words: Broadcast
    widths: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> "_Filter":
        """Build and broadcast a filter from the `shingle` and `width` columns of `df`."""
        count, widths = df.agg(F.count("*"), collect_set("width")).first()
        bitset = np.zeros(
            min(MAX_FILTER_WORDS, 2 << count.bit_length()), dtype=np.int64
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in _FILTER_SHIFTS
        )
        word_index = col("shingle").bitwiseAND(len(bitset) - 1).alias("place")
        word_masks = (
            df.groupBy(word_index).agg(bit_or(expr(mask)).alias("bits")).toArrow()
        )
        bitset[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(bitset), widths)

    def passing(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle that may be in the filter."""
        bitset = self.words.value
        candidates = [np.zeros((2, 0), dtype=np.int64)]
        for width in self.widths:
            starts, _ = words.windows(width)
            hashes = words.span_hashes(starts, width).view(np.int64)
            for shift in _FILTER_SHIFTS:
                is_set = (
                    bitset[hashes & (len(bitset) - 1)] >> (hashes >> shift & 63) & 1
                    == 1
                )
                starts, hashes = starts[is_set], hashes[is_set]
            candidates.append(np.stack([starts, hashes]))
        return tuple(np.concatenate(candidates, axis=1))


def _build_item_shingles(items: DataFrame, window: int) -> DataFrame:
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, window string, width long, offset long, shingle long"
    items = items.select("item_id", corpus.text().alias("text"))
    return items.mapInArrow(partial(_shingle_items, window), schema)


def _select_prefix_shingles(
    docs: DataFrame, shingles: DataFrame, mismatches: int, stage: StageFn
) -> DataFrame:
    """Select the rarest shingles of each distinct window, along with their `offset` in it.

    Shingles are ranked by corpus frequency, then by benchmark frequency. Each mismatched word
    changes at most `width` shingles, so `allowed * width + 1` shingles is the shortest prefix with
    no false negatives.
    """
    texts = docs.select(corpus.text().alias("text"))
    corpus_counts = texts.mapInArrow(
        partial(_count_shingles, _Filter.of(shingles)), "shingle long, seen long"
    )
    frequencies = (
        corpus_counts.unionByName(shingles.select("shingle"), allowMissingColumns=True)
        .groupBy("shingle")
        .agg(
            F.sum("seen").alias("seen"), count_if(col("seen").isNull()).alias("listed")
        )
    )
    by_frequency = sort_array(
        collect_list(struct("seen", "listed", "shingle", "offset"))
    )
    windows = shingles.join(stage(frequencies), "shingle").groupBy("window", "width")
    windows = windows.agg(by_frequency.alias("ranked"))
    max_mismatches = least(lit(mismatches), floor((size("ranked") - 1) / col("width")))
    prefix = F.slice("ranked", 1, (max_mismatches * col("width") + 1).cast("int"))
    return windows.select(
        "window", "width", max_mismatches.alias("allowed"), inline(prefix)
    )


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, window: int
) -> DataFrame:
    """Verify candidates word by word and return `doc`, `window`, `start` and `end` per hit."""
    expected = split("window", " ")
    start = col("place") - col("offset")
    length = size(expected)
    long_enough = length <= col("n_words")
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    context_start = greatest(col("place") - window + 1, lit(0))
    actual = F.slice(
        split("around", " "), (start - context_start + 1).cast("int"), length
    )
    mismatched = array_remove(zip_with(expected, actual, lambda a, b: a != b), False)
    return (
        probes.join(prefixes, "shingle")
        .filter(when(long_enough & in_bounds, size(mismatched) <= col("allowed")))
        .select("doc", "window", start.alias("start"), (start + length).alias("end"))
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits into `spans` (`start`, `end`) per `doc`.

    Hits are merged in one sorted pass, so only a document's merged spans are collected in memory.
    """
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    spans = (
        hits.drop("window")
        .withColumn("opening", span_start)
        .withColumn("opening", F.max("opening").over(doc_window))
        .groupBy("doc", col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )
    return spans.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _collect_matched_items(hits: DataFrame, shingles: DataFrame) -> DataFrame:
    """Collect matched `item_ids` per `doc`, deduplicating windows first to limit join fan-out."""
    window_items = (
        shingles.filter(col("offset") == 0).select("window", "item_id").distinct()
    )
    matched = hits.select("doc", "window").distinct().join(window_items, "window")
    return matched.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _shingle_items(window: int, batches: Batches) -> Batches:
    """Emit one row for each shingle of each item window."""
    for batch in arrays.split_batches(batches, arrays.SLICE_BYTES // window):
        words = TokenizedTexts(batch["text"], _SEPARATORS, lower_case=True)
        lengths = np.minimum(words.per_text, window)
        n_windows = np.where(lengths > 0, words.per_text - lengths + 1, 0)
        item_idx = arrays.owners(n_windows)
        window_starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        widths = np.minimum(lengths[item_idx], SHINGLE_WORDS)
        n_shingles = lengths[item_idx] - widths + 1
        window_idx = arrays.owners(n_shingles)
        starts = arrays.concat_ranges(window_starts, n_shingles)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_idx[window_idx]),
                "window": pc.binary_join(
                    words.spans(window_starts, lengths[item_idx]), " "
                ).take(window_idx),
                "width": widths[window_idx],
                "offset": starts - window_starts[window_idx],
                "shingle": words.span_hashes(starts, widths[window_idx]).view(np.int64),
            }
        )


def _count_shingles(wanted: _Filter, batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches):
        _, hashes = wanted.passing(
            TokenizedTexts(batch["text"], _SEPARATORS, lower_case=True)
        )
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["shingle", "seen"]
        )


def _generate_probes(wanted: _Filter, window: int, batches: Batches) -> Batches:
    """Emit one row per document, plus one per candidate prefix shingle with its context words."""
    for batch in arrays.split_batches(batches):
        words = TokenizedTexts(batch["text"], _SEPARATORS, lower_case=True)
        documents = pa.record_batch({"doc": batch["doc"], "n_words": words.per_text})
        names = [*documents.schema.names, "shingle", "place", "around"]
        nulls = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.string())
        ]
        yield pa.record_batch([*documents.columns, *nulls], names)

        candidates = wanted.passing(words)
        batch_size = arrays.SLICE_BYTES // (16 * window)
        for offset in range(0, len(candidates[0]), batch_size):
            starts, hashes = (
                column[offset : offset + batch_size] for column in candidates
            )
            doc_idx = np.searchsorted(words.offsets, starts, side="right") - 1
            context_start = np.maximum(starts - window + 1, words.offsets[doc_idx])
            context_end = np.minimum(starts + window, words.offsets[doc_idx + 1])
            context = pc.binary_join(
                words.spans(context_start, context_end - context_start), " "
            )
            probe_columns = [
                pa.array(hashes),
                pa.array(starts - words.offsets[doc_idx]),
                context,
            ]
            yield pa.record_batch(
                [*documents.take(doc_idx).columns, *probe_columns], names
            )
