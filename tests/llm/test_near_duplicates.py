from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from tenderlake.llm import corpus, minhash
from tenderlake.llm.hamming import MultiIndex
from tenderlake.llm.near_duplicates import find_near_duplicates
from tenderlake.operators import joins
from tenderlake.sources.workspace import materialize, staging
from tests.llm.documents import (
    assert_rows,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force(rows, width, threshold):
    tokenized = [split_words(text, lower_case=True) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    groups = [{row} for row in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        canonical_id = min({rows[row][0] for row in group} - {None}, default=None)
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


@pytest.mark.parametrize("width, similarity", [(3, "0.85"), (5, "0.8")])
def test_groups_match_brute_force(spark, width, similarity):
    rng = Random(0)
    base = random_text(rng, 150)
    chain = [random_text(rng, 200)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    words = random_text(rng, 99 + width).split()
    threshold_length = int(100 * Fraction(similarity)) + width - 1
    texts = [
        base.upper(),
        *[base] * 20,
        *chain,
        "two words",
        "TWO\nwords",
        "É é",
        "é é",
    ]
    texts += map(
        " ".join, (words, words[:threshold_length], words[1 - threshold_length :])
    )
    texts += [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(120)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, base), *edge_case_rows()]
    groups = find_near_duplicates(
        documents(spark, rows),
        width,
        float(similarity),
        tile_rows=16,
        cell_shingles=2000,
    )
    assert_rows(
        groups.drop("text_hash"), list(brute_force(rows, width, Fraction(similarity)))
    )


@pytest.mark.parametrize(
    "limit, join", [(100, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_broadcast_and_shuffled_hash_joins_select_same_rows(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    docs = materialize(documents(spark, edge_case_rows()))
    is_short = (length("text") < 1000).alias("kept")
    results = materialize(
        corpus.select_keyed_texts(docs).select("doc", "doc.*", is_short)
    )
    short_rows = [
        (doc_id, text) for doc_id, text in edge_case_rows() if len(text or "") < 1000
    ]

    deduplicated = corpus.deduplicate_docs(docs, results)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated.select("doc_id", "text"), list(set(short_rows)))
    fetched = corpus.fetch_texts(
        docs, materialize(results.filter("kept").select("doc").distinct())
    )
    assert_rows(
        fetched.select("doc.doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in short_rows],
    )
    for df in (deduplicated, fetched):
        df.explain()
        plan = capsys.readouterr().out
        assert join in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_join_returns_each_pair_within_hamming_radius_once(spark, errors):
    index = MultiIndex(symbols=70, bits=3, radius=23, errors=errors)
    rng = np.random.default_rng(0)
    symbols = np.repeat(rng.integers(0, 8, (4, 70)), 30, axis=0)
    noise_mask = rng.random(symbols.shape) < rng.uniform(0, 0.4, (len(symbols), 1))
    symbols = np.where(noise_mask, rng.integers(0, 8, symbols.shape), symbols)
    # Worst case for pigeonhole filtering: the maximum allowed mismatches, spread evenly.
    symbols[1] = symbols[0] ^ np.isin(np.arange(70), np.arange(23) * 3)
    nodes = np.arange(len(symbols))
    columns = {"node": nodes, "group": nodes, "signature": index.pack(symbols)}
    signatures = spark.createDataFrame(pa.table(columns))
    with staging() as stage:
        tiles = index.tiles(
            index.buckets(signatures, stage), signatures, stage, tile_rows=5
        ).toArrow()
    (batch,) = tiles.combine_chunks().to_batches()
    pairs = batch["node"].to_numpy()[np.hstack(list(index.close_rows(batch)))].T
    expected = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (symbols[a] != symbols[b]).sum() <= 23
    ]
    assert (0, 1) in expected
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected


def test_signature_distances_match_binomial_model_and_stay_within_radius():
    rng = Random(0)
    tokenized = [random_text(rng, 100).split() for _ in range(3000)]
    texts = pa.array(
        [" ".join(words[:size]) for words in tokenized for size in (100, 85)]
    )
    index = minhash.choose_index(0.85, max_miss=1e-6)
    symbols = (
        minhash.compute_minhashes(*minhash.build_shingle_sets(texts, 1), index.symbols)
        % 2**index.bits
    )
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.15 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.15 * 0.85 * index.symbols, rel=0.1)
    assert distances.max() <= index.radius
