"""Tests for the built-in corpus queries on sample and empty tables."""

import math
import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tenderlake.llm import queries, statements
from tenderlake.llm.__main__ import main
from tenderlake.llm.license_templates import TEMPLATES
from tests.llm.documents import assert_matches_sql, assert_rows
from tests.llm.test_token_files import tokenizer_path


def read_column_by_doc_id(input_dir, table, column):
    rows = pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
    return dict(sorted((row["doc_id"], row[column]) for row in rows))


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "near_dedup",
        "exact_dedup",
        "benchmark_overlap",
        "embedding_clusters",
        "phrase_collocations",
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, name):
    statement = getattr(statements, f"{name.upper()}_SQL")
    assert_matches_sql(
        getattr(queries, name)(spark, sample_tables), statement, sample_tables
    )


def test_token_checksums_match_reference_tokenizer(spark, sample_tables):
    texts = read_column_by_doc_id(sample_tables, "documents", "text")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts.values()
    ]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows(queries.token_output(spark, sample_tables), list(expected))


def test_license_scan_matches_naive_substring_search(spark, sample_tables):
    expected = [
        (
            doc_id,
            ",".join(
                sorted({name for name, template in TEMPLATES if template in text})
            ),
        )
        for doc_id, text in read_column_by_doc_id(
            sample_tables, "documents", "text"
        ).items()
    ]
    assert_rows(
        queries.license_scan(spark, sample_tables).select("doc_id", "licenses"),
        expected,
    )


@pytest.mark.parametrize(
    "query, label, rare, floor",
    [
        (queries.quality_scores, "quality", 0, 0.97),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_held_out_precision_and_recall(spark, data_dir, query, label, rare, floor):
    labels = read_column_by_doc_id(f"{data_dir}/sf0.1", "labels", label)
    rows = query(spark, f"{data_dir}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    predicted_ids = {row.doc_id for row in eval_rows if row.predicted == rare}
    expected_ids = {row.doc_id for row in eval_rows if labels[row.doc_id] == rare}
    assert len(predicted_ids & expected_ids) >= floor * max(
        len(predicted_ids), len(expected_ids)
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, sample_tables, tmp_path, query):
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_tables}/documents.parquet", tmp_path)
    assert_rows(query(spark, str(tmp_path)), query(spark, sample_tables).collect())


def test_language_model_compresses_held_out_texts(spark, sample_tables):
    rows = queries.language_model_scores(spark, sample_tables).collect()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
    assert all(-math.inf < row.score < 0 for row in rows)
    assert np.mean([row.bits_per_byte for row in rows if row.held_out]) < 3


def test_cli_writes_source_mix_with_all_documents(spark, sample_tables, output):
    main(["source_mix", "--data", sample_tables, "--output", output])
    rows = pq.read_table(output).to_pylist()
    doc_ids = list(read_column_by_doc_id(sample_tables, "documents", "text"))
    assert sorted(row["doc_id"] for row in rows if row["epoch"] == 0) == doc_ids
    selected_positions = sorted(row["position"] for row in rows if row["selected"])
    assert selected_positions == list(range(len(doc_ids)))


def test_empty_tables_produce_empty_results(spark, sample_tables, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample_tables}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    jobs = [corpus_pipeline.run, *queries.QUERIES]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
            == [[]] * 14
        )
