from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tenderlake.sources.workspace import materialize
from tests.llm.documents import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    random, input_dir = Random(0), str(tmp_path)
    clean = {n: random_text(random, 120, vocabulary=400) for n in range(100)}
    question = random_text(random, 30)
    # The insult is synthetic test data.
    toxic = {
        n: f"{random_text(random, 40, vocabulary=400)} blockhead"
        for n in range(100, 130)
    }
    duplicates = {200: clean[1], 201: apply_random_edits(random, clean[2], 1)}
    contaminated = {300: f"{random_text(random, 60)} {question}"}
    rows = [*(clean | toxic | duplicates | contaminated).items(), *edge_case_rows()]
    sources = [
        None if n is None else "small" if n % 10 == 0 else "large" for n, _ in rows
    ]
    documents(spark, rows, sources).write.parquet(f"{input_dir}/documents.parquet")
    labelled_ids = [*range(50), *range(100, 120)]
    labels = pa.table(
        {"doc_id": labelled_ids, "toxic": [int(n in toxic) for n in labelled_ids]}
    )
    pq.write_table(labels, f"{input_dir}/labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), f"{input_dir}/benchmark.parquet"
    )

    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    id_counts = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    removed_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids[:3] == [set(toxic), {*duplicates, -7}, set(contaminated)]
    assert removed_ids[3] and all(n % 10 for n in removed_ids[3])
    assert id_counts[5] == id_counts[4] and id_counts[4].total() == id_counts[3].total()
    assert id_counts[3][None] == 2 and all(
        id_counts[4][n] >= 1 for n in range(0, 100, 10)
    )

    written = sorted(stage_dfs[-1].collect(), key=lambda row: row.start)
    assert [row.start for row in written] == [
        0,
        *accumulate(row.n_tokens for row in written[:-1]),
    ]
    is_small = [row.doc_id in range(0, 100, 10) for row in written]
    small_ratio = sum(is_small) / len(written)
    assert all(
        abs(count - small_ratio * n) < 1
        for n, count in enumerate(accumulate(is_small), 1)
    )
    assert (
        sorted(
            corpus_pipeline.run(spark, input_dir).collect(), key=lambda row: row.start
        )
        == written
    )
