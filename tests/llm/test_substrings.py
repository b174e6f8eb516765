from collections import Counter
from random import Random

import pytest

from tenderlake.llm.substrings import remove_repeated_passages
from tests.llm.documents import (
    assert_rows,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force(rows, window):
    tokenized = [split_words(text) for _, text in rows]
    ngrams = [
        [" ".join(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(gram for grams in ngrams for gram in grams)
    for (doc_id, _), words, grams in zip(rows, tokenized, ngrams):
        removed = {
            i + k
            for i, gram in enumerate(grams)
            if counts[gram] > 1
            for k in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), kept_text


@pytest.mark.parametrize("window, crowded_anchor", [(35, 512), (35, 3), (4, 8)])
def test_substring_dedup_matches_brute_force(spark, window, crowded_anchor):
    random = Random(0)
    base = random_text(random, 300)
    boilerplate = random_text(random, 70)
    line = random_text(random, 20)
    texts = [
        base,
        base.upper(),
        "ha " * 200,
        f"{boilerplate} {boilerplate}",
        random_text(random, 2000, vocabulary=2),
    ]
    texts += [apply_random_edits(random, base, edits) for edits in (1, 5, 20)]
    for passage in [boilerplate, line] * 30 + [
        random_text(random, window),
        random_text(random, window - 1),
    ] * 2:
        texts.append(
            f"{random_text(random, random.randrange(50))}\n{passage}\t{random_text(random, 9)}"
        )
    rows = [*enumerate(texts), *edge_case_rows()]
    cleaned = remove_repeated_passages(
        documents(spark, rows), window, 500, crowded_anchor
    )
    columns = "doc_id", "n_words", "n_removed", "kept_text"
    assert_rows(cleaned.select(*columns), list(brute_force(rows, window)))


def test_spans_are_merged_and_windows_respect_document_boundaries(spark):
    rows = [
        (1, "a b c d x a b c"),
        (2, "y b c d"),
        (3, "p q"),
        (4, "r s"),
        (5, "p q r s"),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), window=3).collect()
    assert {row.doc_id: [tuple(span) for span in row.removed] for row in cleaned} == {
        1: [(0, 4), (5, 3)],
        2: [(1, 3)],
        3: [],
        4: [],
        5: [],
    }
