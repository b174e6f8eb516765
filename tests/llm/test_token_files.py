import os
import tracemalloc
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tenderlake.llm import tokenizing
from tenderlake.llm.token_files import TokenShard, read_tokens, write_tokens
from tenderlake.llm.tokenizing import Encoder
from tests.llm.documents import documents, edge_case_rows, random_text

TEXT_FRAGMENTS = [
    *"ab É.,!?'1<\n\t\r\x1c\x85  　😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, tokenizer_path())


@pytest.mark.parametrize(
    "name, special_as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_piecewise_encoding_matches_full_text_encoding(spark, name, special_as_text):
    encoder = Encoder.load(spark, tokenizer_path(name), special_as_text)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_trailing_whitespace_is_encoded_independently_of_next_text(encoder):
    texts = ["", "\n\n", "a", "b\n\n", "", "c."]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def measure_encoder_memory_mb(spark, batches):
    """Encode `batches` with a new encoder; return retained (Python + Arrow) and peak Python MB."""
    encoder = Encoder.load(spark, tokenizer_path())
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for texts in batches:
            encoder.encode(texts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return (
        retained_bytes + pa.total_allocated_bytes() - arrow_baseline
    ) / 1e6, peak_bytes / 1e6


def test_cache_memory_stays_low_for_large_vocabulary(spark):
    random = Random(0)
    batches = [
        pa.array([random_text(random, 20_000, vocabulary=10**9)]) for _ in range(5)
    ]
    retained_mb, _ = measure_encoder_memory_mb(spark, batches)
    assert 1 < retained_mb < 6


def test_peak_memory_is_bounded_for_texts_without_spaces(spark):
    # The texts are synthetic, built from randomly sampled characters.
    random = Random(0)
    characters = [chr(code) for code in range(0x4E00, 0x9000)]
    texts = ["".join(random.choices(characters, k=300)) for _ in range(1000)]
    _, peak_mb = measure_encoder_memory_mb(spark, [pa.array(texts)])
    assert peak_mb < 8


@pytest.mark.parametrize("limit", [{}, {"CACHED_PIECES": 50}, {"_CACHE_BYTES": 1000}])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    spark, monkeypatch, limit
):
    for name, value in limit.items():
        monkeypatch.setattr(tokenizing, name, value)
    encoder = Encoder.load(spark, tokenizer_path())
    random = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    colliding = [f"{'a' * 9}{letter}{'a' * 22}" for letter in "bcd"]
    for _ in range(5):
        texts = [
            *random.sample(colliding, 2),
            random_text(random, 40, vocabulary=200),
            "a",
            "a\x00",
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_shards_round_trip_all_texts_in_doc_id_order(spark, encoder, tmp_path):
    random = Random(0)
    output_dir = str(tmp_path / "with space")
    rows = [
        (doc_id, random_text(random, doc_id % 40)) for doc_id in range(600, 0, -1)
    ] + edge_case_rows()
    manifest = write_tokens(
        documents(spark, rows), output_dir, encoder, end_id=0
    ).collect()
    actual = sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)

    assert len(manifest) == len({row.shard for row in actual})
    assert [row.doc_id for row in actual] == [None] * 2 + sorted(
        i for i, _ in rows if i is not None
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    assert {token_ids[-1] for token_ids in ids} == {0}
    texts = Tokenizer.from_file(tokenizer_path()).decode_batch(
        [token_ids[:-1] for token_ids in ids]
    )
    decoded = [(row.doc_id, text) for row, text in zip(actual, texts)]
    assert sorted(decoded, key=repr) == sorted(
        ((i, text or "") for i, text in rows), key=repr
    )


def test_shard_supports_memory_mapped_random_access_without_spark(
    spark, encoder, output
):
    docs = documents(
        spark, [(1, "Hello world"), (2, None), (3, "Hello")], ["c", "b", "a"]
    )
    (entry,) = write_tokens(
        docs, output, encoder, end_id=50256, order_by="source"
    ).collect()
    path = f"{output}/{entry.file}"
    token_ids = np.memmap(path, "<u2", "r", shape=entry.n_tokens)
    assert token_ids.tolist() == [15496, 50256, 50256, 15496, 995, 50256]
    with pa.memory_map(path) as file:
        shard = TokenShard(file)
        assert shard.doc_ids.to_pylist() == [3, 2, 1]
        assert shard[2].tolist() == [15496, 995, 50256]


def test_orphan_files_are_ignored_and_committed_output_is_not_overwritten(
    spark, encoder, output
):
    docs = documents(spark, [(1, "text")])
    write_tokens(docs, output, encoder, end_id=0)
    orphan = Path(output, "shards", "0000000-lost.tokens")
    orphan.write_bytes(b"half a file")
    with pytest.raises(AnalysisException):
        write_tokens(docs, output, encoder, end_id=0)
    assert read_tokens(spark, output).count() == 1
    with pytest.raises(ValueError, match="not a complete"), pa.memory_map(
        str(orphan)
    ) as file:
        TokenShard(file)
