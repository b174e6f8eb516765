import re
from random import Random

import pyarrow as pa
import pytest

from tenderlake.llm import decontamination
from tenderlake.llm.decontamination import find_contamination
from tests.llm.documents import (
    assert_rows,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def benchmark(spark, items):
    return spark.createDataFrame(pa.table(dict(zip(["item_id", "text"], zip(*items)))))


def brute_force(rows, items, mismatches):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    windows = [
        (item_id, words[i : i + 13])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for i in range(max(len(words) - 12, bool(words)))
    ]
    vocabulary = {word for _, window in windows for word in window}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for start in (
            start
            for start in range(len(words))
            if vocabulary & set(words[start : start + 3])
        ):
            for item_id, window in windows:
                candidate = words[start : start + len(window)]
                max_mismatches = min(mismatches, max(0, len(window) - 4) // 4)
                if (
                    len(candidate) == len(window)
                    and sum(map(str.__ne__, window, candidate)) <= max_mismatches
                ):
                    hit_positions |= set(range(start, start + len(window)))
                    matched_ids |= {item_id} - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(
    "mismatches, filter_words", [(0, 1 << 22), (0, 1), (2, 1 << 22)]
)
def test_hits_match_brute_force(spark, monkeypatch, mismatches, filter_words):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = Random(0)
    long = random_text(rng, 40)
    exact = random_text(rng, 13)
    short = random_text(rng, 6)
    items = [
        (1, long),
        (2, exact),
        (3, short),
        (4, "Solo"),
        (5, "é pair"),
        (6, "?!"),
        (7, None),
    ]
    items += [(10, exact), (10, exact), (None, "no id at all"), (11, "la " * 20)]
    words = long.split()
    texts = [
        long.upper().replace(" ", ", "),
        " ".join(words[5:17]),
        " ".join(words[5:18]),
    ]
    texts += [
        f"{exact} {random_text(rng, filler_words)}" for filler_words in (247, 248)
    ]
    texts += [
        f"{short} x {short}",
        "solo_SOLO",
        "É pair é-pair",
        "no id at all",
        "la " * 30,
    ]
    texts += [
        f"{random_text(rng, n)} {apply_random_edits(rng, long, n % 5)} {random_text(rng, 3)}"
        for n in range(20)
    ]
    rows = [*enumerate(texts), (0, texts[0]), *edge_case_rows()]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), mismatches=mismatches
    )
    assert_rows(
        result.drop("text_hash", "spans"), list(brute_force(rows, items, mismatches))
    )


def test_merges_overlapping_spans_and_supports_string_item_ids(spark):
    items = benchmark(spark, [("b", "one two three"), ("a", "three four")])
    result = find_contamination(
        documents(spark, [(1, "x one two three four y three four")]), items
    )
    row = result.first()
    assert ([tuple(span) for span in row.spans], row.item_ids) == (
        [(1, 5), (6, 8)],
        ["a", "b"],
    )


def test_reports_all_spans_for_frequently_repeated_benchmark_text(spark):
    question = random_text(Random(7), 15)
    repeats = 20_000
    docs = documents(
        spark, [(1, f"{question} gap " * repeats), (2, f"{question} " * 3)]
    )
    items = spark.createDataFrame(
        [(1, question), (2, question)], "item_id long, text string"
    )
    separated, adjacent = sorted(find_contamination(docs, items).collect())
    assert separated.spans == [(16 * i, 16 * i + 15) for i in range(repeats)]
    assert (separated.n_hit, separated.item_ids) == (15 * repeats, [1, 2])
    assert adjacent.spans == [(0, 45)]


def test_frequent_window_shared_by_many_items_does_not_fan_out(spark):
    question = random_text(Random(8), 13)
    repeats = 20_000
    docs = documents(spark, [(1, f"{question} gap " * repeats)])
    row = find_contamination(
        docs, benchmark(spark, [(n, question) for n in range(repeats)])
    ).first()
    assert (row.n_hit, row.item_ids) == (13 * repeats, list(range(repeats)))


def test_empty_benchmark_flags_no_documents(spark):
    docs = documents(spark, [(1, "one two")])
    items = benchmark(spark, [(1, "one two")]).limit(0)
    assert_rows(
        find_contamination(docs, items).select("n_words", "contaminated"), [(2, False)]
    )
