"""A batch that touches every file must not shuffle unchanged rows."""

from random import Random

import pytest
from pyspark.sql.functions import col, isnull, lit, nullif
from pyspark.sql.types import StringType

from tenderlake.operators import lookup, positions
from tenderlake.operators.joins import union_by_name
from tenderlake.operators.merge import upsert_raw_records
from tenderlake.plans.ingest import merge_records, restore
from tenderlake.plans.repair import deduplicate_keys
from tenderlake.schema import DEADLINE, KEY, LABEL, PUBLISHED
from tenderlake.sources import tables, workspace
from tenderlake.sources.tables import NoticeTable
from tests.building import (
    FOOD,
    NOW,
    notice,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    count_rows_read,
    stored,
)


@pytest.fixture(autouse=True)
def every_file_is_large(monkeypatch):
    monkeypatch.setattr(tables, "LARGE_FILE_BYTES", 0)


def rows_share_file(table, condition, **audit_columns):
    """Return whether any file contains both matching and non-matching rows."""
    file_matches_df = (
        table.read(**audit_columns).select("_metadata.file_path", condition).distinct()
    )
    files = [file for file, _ in file_matches_df.collect()]
    return len(set(files)) < len(files)


@pytest.mark.parametrize("most_bitmaps", [0, 100])
def test_update_shuffles_only_matching_rows(spark, output, monkeypatch, most_bitmaps):
    monkeypatch.setattr(positions, "MAX_BROADCAST_BITMAPS", most_bitmaps)
    key = nullif("id", lit(0)).cast("string").alias(KEY)
    fields = {
        PUBLISHED: lit("2026-01-01"),
        DEADLINE: lit("2026-02-01"),
        "note": lit("old"),
    }
    source_df = spark.range(12_000, numPartitions=1).withColumns(fields)
    table = NoticeTable(spark, f"{output}/100% full", rows_per_file=7000)
    matched_counts = []
    table.replace(
        union_by_name(stored(spark), source_df.select(key, *fields)), unique=True
    )

    def add_label(matched_df):
        matched_counts.append(matched_df.count())
        return matched_df.withColumn(LABEL, lit(FOOD))

    table.update(spark.range(13_000).filter("id % 7 < 3").select(key), add_label)
    expected = [
        (str(n) if n else None, *((FOOD, None) if n % 7 < 3 else (None, "old")))
        for n in sorted(range(12_000), key=str)
    ]
    assert (
        collect_sorted_rows(table.read(note=StringType()), KEY, LABEL, "note")
        == expected
    )
    assert matched_counts == [sum(label == FOOD for _, label, _ in expected)]
    assert table.closing_between("2026-02-01", "2026-02-02").count() == 12_000
    assert rows_share_file(table, isnull(LABEL)) == (most_bitmaps == 0)


def test_update_looks_up_keys_once(spark, output, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_LISTED_KEYS", 0)
    key = nullif("id", lit(0)).cast("string").alias(KEY)
    table = NoticeTable(spark, output)
    table.replace(
        union_by_name(stored(spark), spark.range(20_000).select(key)), unique=True
    )

    def update_labels():
        keys_df = stored(spark, *map(notice, [None, "7", "19999", "unknown"]))
        table.update(keys_df, lambda df: df.withColumn(LABEL, lit(FOOD)))

    # Expect three scans: look up the keys, shuffle the matching rows and copy the rest.
    assert count_rows_read(spark, update_labels) < 4 * 20_000
    assert collect_sorted_rows(table.read().groupBy(LABEL).count()) == [
        (None, 19_997),
        (FOOD, 3),
    ]


def test_update_matches_edge_case_keys_in_large_and_small_files(
    spark, output, monkeypatch
):
    def upsert_notices(month, *keys, text=None):
        rows = (notice(key, text, data_publicacao=f"2026-{month}-01") for key in keys)
        table.upsert(stored(spark, *rows))

    table = NoticeTable(spark, output)
    upsert_notices(
        "01", None, None, "A", "A", "B", text=Random(0).randbytes(100_000).hex()
    )
    upsert_notices("02", "", "C")
    upsert_notices("03", "D")
    monkeypatch.setattr(tables, "LARGE_FILE_BYTES", 50_000)
    march_files = {
        file for file in table.read().inputFiles() if "month=2026-03" in file
    }
    for keys in ([], ["unknown"], [None, "", "A", "A"]):
        keys_df = stored(spark, *map(notice, keys))
        table.update(keys_df, lambda df: df.withColumn(LABEL, lit(FOOD)))
    assert collect_sorted_rows(table.read(), KEY, LABEL) == [
        (key, FOOD if key in keys else None)
        for key in (None, None, "", "A", "A", "B", "C", "D")
    ]
    assert march_files < set(table.read().inputFiles())


def test_merge_copies_untouched_rows_and_matches_full_upsert(spark, output):
    table = NoticeTable(spark, output)
    notices = (notice(key, "old", FOOD) for key in (None, "A", "B", "C"))
    table.replace(stored(spark, *notices), unique=True)
    records_df = make_raw_df(
        spark,
        make_record(" A ", "new"),
        make_record("B", "old"),
        make_record(""),
        make_record("D"),
    )
    expected_df = upsert_raw_records(table.read(), records_df)
    merged_df = merge_records(records_df, table)
    assert merged_df.columns == expected_df.columns and collect_sorted_rows(
        merged_df
    ) == collect_sorted_rows(expected_df)
    is_untouched = col("merge_action") == "untouched"
    assert collect_sorted_rows(merged_df.filter(is_untouched), KEY) == [("C",)]
    assert not rows_share_file(table, is_untouched, merge_action=StringType())


@pytest.mark.parametrize("most_bitmaps", [0, 100])
def test_chunked_batch_matches_full_upsert(spark, output, monkeypatch, most_bitmaps):
    monkeypatch.setattr(positions, "MAX_BROADCAST_BITMAPS", most_bitmaps)
    monkeypatch.setattr(workspace, "ROWS_PER_PIECE", 3)
    notices_df = stored(
        spark, *(notice(key, "old", FOOD) for key in (None, "", "A", "B", " D"))
    )
    notices_df = notices_df.withColumnRenamed("store_id", "ficha")
    table = NoticeTable(spark, output)
    table.replace(notices_df, unique=True, columns=notices_df.schema)
    superseded_records = [make_record(key, "lost") for key in (None, "A", "B", "D")]
    records_df = make_raw_df(
        spark,
        *superseded_records,
        make_record(" A ", "new"),
        make_record("B", "old"),
        make_record(""),
        make_record("D"),
    )
    records_df = records_df.union(records_df).coalesce(1)
    base_df = table.read()
    expected_df = upsert_raw_records(base_df, records_df)
    for merged_df in (
        merge_records(records_df, table),
        restore(base_df, records_df, NOW, table),
    ):
        assert collect_sorted_rows(
            merged_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df)
        assert collect_sorted_rows(merged_df, KEY, "merge_action", "ficha") == [
            (None, "updated", 1),
            ("", "untouched", 2),
            (" D", "untouched", 5),
            ("A", "updated", 3),
            ("B", "unchanged", 4),
            ("D", "inserted", None),
        ]


def test_merge_gets_file_sizes_without_scanning_rows(spark, output):
    key = nullif("id", lit(0)).cast("string").alias(KEY)
    table = NoticeTable(spark, f"{output}/100% full")
    table.replace(
        union_by_name(stored(spark), spark.range(5000).select(key)), unique=True
    )
    records_df = make_raw_df(spark, make_record("7", "new"), make_record("new"))
    # Expect three scans: look up the key, shuffle the matching row and copy the rest.
    assert count_rows_read(spark, lambda: merge_records(records_df, table)) < 4 * 5000
    action_counts_df = (
        table.read(merge_action=StringType()).groupBy("merge_action").count()
    )
    assert collect_sorted_rows(action_counts_df) == [
        ("inserted", 1),
        ("untouched", 4999),
        ("updated", 1),
    ]


def test_chunked_merge_handles_all_new_or_all_existing_keys(spark, output, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_PIECE", 1)
    table = NoticeTable(spark, output)

    def merge_key(key):
        merged_df = merge_records(
            make_raw_df(spark, make_record(key, "lost"), make_record(key)), table
        )
        return collect_sorted_rows(merged_df, KEY, "merge_action")

    assert merge_key("A") == [("A", "inserted")]
    assert merge_key("B") == [("A", "untouched"), ("B", "inserted")]
    assert merge_key("A") == [("A", "unchanged"), ("B", "untouched")]


@pytest.mark.parametrize(
    "rows_per_file, january_files", [(1000, 1), (200, 4), (99, 4), (90, 5)]
)
def test_repair_shuffles_only_sparse_months_and_oversized_tasks(
    spark, tmp_path, output, rows_per_file, january_files
):
    days = ["2026-02-01", None, *["2026-01-01"] * 97] * 4
    notices = [
        notice(str(max(n, 1)), data_publicacao=day) for n, day in enumerate(days)
    ]
    writer = stored(spark, *notices).coalesce(1).write.option("maxRecordsPerFile", 99)
    writer.parquet(f"{tmp_path}/source")
    source_df = spark.read.parquet(f"{tmp_path}/source")
    table = NoticeTable(spark, f"{tmp_path}/notices", rows_per_file=rows_per_file)
    result = deduplicate_keys(source_df, table, output)
    assert collect_sorted_rows(result.kept, *source_df.columns) == collect_sorted_rows(
        source_df.filter("store_id > 1")
    )
    assert collect_sorted_rows(result.set_aside, "store_id") == [(1,)]
    partition_dirs = sorted(file.split("/")[-2] for file in table.read().inputFiles())
    assert partition_dirs == ["month=2026-01"] * january_files + [
        "month=2026-02",
        "month=unknown",
    ]
