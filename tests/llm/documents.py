"""Small test corpora. All text is synthetic, including the offensive and garbled samples."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc row place text_hash score kept count slot position label node bucket a.b".split()


def documents(
    spark: SparkSession, rows: Rows, sources: list | None = None
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for name collisions."""
    data = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
    }
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(pa.table(data)).repartition(3).select("*", *extra_cols)


def random_text(rng: Random, num_words: int, vocabulary: int = 10**6) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    rng = Random(99)
    duplicate_text = random_text(rng, 60)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r"),
        (-4, "Ünïcode stays ONE word 😀 \x00 \x1f"),
        (-5, random_text(rng, 150_000)),
        (-6, "x" * 40_000),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-8, random_text(rng, 50)),
        (-8, random_text(rng, 40)),
        (None, random_text(rng, 45)),
        (None, None),
        (2**63 - 1, "one"),
    ]


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    assert_same_rows([tuple(row) for row in result.collect()], expected)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
    expected = conn.sql(query)
    assert result.columns == list(expected.columns)
    assert_rows(result, expected.fetchall())
