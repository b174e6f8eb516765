import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import length, xxhash64

from tenderlake.llm.exact_duplicates import (
    MAX_CHUNK_CHARACTERS,
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.documents import assert_rows, documents, edge_case_rows, random_text


def brute_force(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    for (doc_id, _), text in zip(rows, texts):
        group = [
            other_id
            for (other_id, _), other_text in zip(rows, texts)
            if other_text == text
        ]
        canonical_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(group), doc_id == canonical_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize(
    "chunk_hash", [xxhash64, length], ids=["strong hash", "colliding hash"]
)
def test_groups_match_brute_force_regardless_of_hash_collisions(spark, chunk_hash):
    base = random_text(Random(0), 900)
    texts = [
        base,
        base.replace(" ", "\n \t"),
        f" {base}",
        f"\r\n{base}",
        f"{base} ",
        base.upper(),
    ]
    rows = [
        *enumerate([*texts, "a b", "b a", "ab", "a b", *["hot"] * 50]),
        *edge_case_rows(),
    ]
    groups = find_exact_duplicates(documents(spark, rows), 64, chunk_hash)
    assert_rows(groups.drop("text_hash", "n_chunks"), list(brute_force(rows)))


def test_chunks_are_lossless_bounded_and_stable_after_insertion(spark):
    base = random_text(Random(1), 3000)
    texts = [base, f"inserted {base}", "é" * 50_000, "", " a  b "]
    chunked = documents(spark, list(enumerate(texts))).select(
        "doc_id", content_defined_chunks("text", 32)
    )
    chunks = [doc_chunks for _, doc_chunks in sorted(chunked.collect())]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert (
        max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks)
        == MAX_CHUNK_CHARACTERS
    )
    assert len(chunks[0]) > 50 and len(set(chunks[0]) - set(chunks[1])) == 1


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = documents(
        spark, [(3, "a  b"), (2, "a\nb"), (2, "a\nb"), (None, "a b"), (None, "c")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text", "kept"),
        [(2, "a\nb", "extra"), (None, "c", "extra")],
    )
