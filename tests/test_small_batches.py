"""Tests that small-batch I/O scales with batch size rather than table size."""

import re
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    format_string,
    lit,
    md5,
)
from pyspark.sql.types import StringType

from tenderlake.arguments import Request
from tenderlake.operators import lookup
from tenderlake.operators.joins import union_by_name
from tenderlake.plans.alerts import find_alerts, find_stored_alerts
from tenderlake.plans.categorize import categorize, write_back_replies
from tenderlake.plans.ingest import ingest
from tenderlake.schema import DEADLINE, KEY, LABEL
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import RecordedTransport
from tests.building import (
    FOOD,
    HEALTH,
    NOW,
    body,
    calls,
    notice,
    page,
    pages,
    collect_sorted_rows,
    sent,
    stored,
)
from tests.stand_ins import CountingModel

FILES, ROWS_PER_FILE = 500, 200


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a table with ten months of unlabelled notices.

    Keys are hashes, so every file spans the full key range.
    """
    df = spark.range(FILES * ROWS_PER_FILE, numPartitions=1).select(
        md5(col("id").cast("string")).alias(KEY),
        lit(FOOD).alias("objeto_compra"),
        format_string("2025-%02d-01", col("id") % 10 + 1).alias("data_publicacao"),
    )
    table = NoticeTable(
        spark, str(tmp_path_factory.mktemp("large")), rows_per_file=ROWS_PER_FILE
    )
    table.replace(union_by_name(stored(spark), df), unique=True)
    assert len(table.read().inputFiles()) == FILES
    return table


def make_notices_with_keys(spark, *keys):
    return stored(spark, *map(notice, keys))


def get_largest_keys(table, count):
    return [row[KEY] for row in table.read().orderBy(desc(KEY)).take(count)]


def changes(table, job):
    """Run the job and return the number of files superseded and rows written."""
    files_before = set(table.read().inputFiles())
    job()
    files_after = set(table.read().inputFiles())
    return len(files_before - files_after), sum(
        pq.read_metadata(file).num_rows for file in files_after - files_before
    )


def count_scanned_rows(df):
    """Return the total rows output by the file scans of an already collected DataFrame."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_lookup_of_fifty_keys_skips_most_row_groups(spark, large):
    lookup_keys = Random(0).sample(get_largest_keys(large, FILES * ROWS_PER_FILE), 50)
    matches_df = large.look_up(
        make_notices_with_keys(spark, *lookup_keys, "unknown", None)
    )
    assert sorted(row[KEY] for row in matches_df.collect()) == sorted(lookup_keys)
    assert 50 <= count_scanned_rows(matches_df) <= 60 * ROWS_PER_FILE


def test_labelling_fifty_notices_rewrites_at_most_fifty_files(large, tmp_path, output):
    labeller = CountingModel(tmp_path).labeller
    files_superseded, rows_written = changes(
        large, lambda: categorize(large, labeller, output, limit=50)
    )
    assert 0 < files_superseded <= 50 and rows_written <= 50 * ROWS_PER_FILE
    labelled_count = count_if(col(LABEL) == FOOD)
    counts = large.read().agg(F.count("*"), count_distinct(KEY), labelled_count)
    assert collect_sorted_rows(counts) == [
        (FILES * ROWS_PER_FILE, FILES * ROWS_PER_FILE, 50)
    ]


def test_small_ingest_and_reply_write_back_rewrite_only_affected_files(
    spark, large, output
):
    first_key, second_key = get_largest_keys(large, 2)
    transport = RecordedTransport(
        pages(spark, page(body(sent(first_key, "moved"), sent("0 new"))))
    )
    files_superseded, rows_written = changes(
        large, lambda: ingest(transport, Request(), large, output)
    )
    assert files_superseded == 1 and rows_written <= ROWS_PER_FILE + 1
    replies = calls(spark, (second_key, HEALTH), ("unknown", HEALTH))
    files_superseded, rows_written = changes(
        large, lambda: write_back_replies(large, replies)
    )
    assert files_superseded == 1 and rows_written <= ROWS_PER_FILE


def test_compaction_merges_small_files_within_partition_and_preserves_rows(
    spark, output
):
    def upsert_notices(month, *keys):
        dates = {"data_publicacao": f"{month}-01", DEADLINE: f"{month}-20"}
        df = stored(spark, *(notice(key, **dates) for key in keys))
        table.upsert(df.withColumn("batch", lit(str(keys))), unique=True)

    table = NoticeTable(spark, output, rows_per_file=4)
    assert table.compact() == 0
    upsert_notices("2026-01", "A", "B")
    upsert_notices("2026-02", "alone in its month")
    retained_files = set(table.read().inputFiles())
    upsert_notices("2026-01", "C")
    upsert_notices("2026-01", None)
    before_df = table.read(batch=StringType())

    assert changes(table, table.compact) == (2, 2)
    assert (
        retained_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 3
    )
    assert collect_sorted_rows(table.read(batch=StringType())) == collect_sorted_rows(
        before_df
    )
    assert table.has_unique_keys()
    assert table.closing_between("2026-01-20", "2026-01-21").count() == 4
    assert collect_sorted_rows(
        table.look_up(make_notices_with_keys(spark, "C", None)), KEY
    ) == [(None,), ("C",)]
    runs = table.runs()
    assert table.compact() == 0 and table.runs() == runs


@pytest.mark.parametrize("most_listed", [0, 100])
def test_lookup_returns_same_rows_with_key_list_or_join(
    spark, output, monkeypatch, most_listed
):
    monkeypatch.setattr(lookup, "MAX_LISTED_KEYS", most_listed)
    edge_case_keys = [
        None,
        "",
        " A",
        "a",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "😀\x00",
        "%41",
    ]
    table = NoticeTable(spark, f"{output}/a folder named 100%")
    table.upsert(
        make_notices_with_keys(
            spark, *edge_case_keys, *edge_case_keys, "A", "x" * 300, "x" * 301
        )
    )
    for lookup_keys in ([], edge_case_keys, ["x" * 300, None]):
        matches_df = table.look_up(
            make_notices_with_keys(spark, *lookup_keys, *lookup_keys)
        )
        assert collect_sorted_rows(matches_df) == [
            row for row in collect_sorted_rows(table.read()) if row[0] in lookup_keys
        ]
    table.upsert(make_notices_with_keys(spark, *edge_case_keys))
    assert table.read().count() == len(edge_case_keys) + 3


def test_alerts_skip_partitions_without_deadlines_in_range(spark, output):
    dirty_deadlines = [
        None,
        "",
        "01/04/2026",
        "31/12/2025",
        "2062-04-08",
        "2026-02-30",
        "a definir",
    ]
    deadlines_by_month = {
        "2025-12": ["2026-04-05T23:00:00", "2026-04-14T00:00:00"],
        "2026-01": ["2026-04-08junk"],
        "2026-02": [],
        "2026-03": ["2026-04-1"],
    }

    def make_notice(month, deadline):
        return notice(
            f"{month} {deadline}", data_publicacao=f"{month}-01", **{DEADLINE: deadline}
        )

    def get_scanned_months(as_of, days=7):
        alerts = find_stored_alerts(table, as_of, days).closing
        assert collect_sorted_rows(alerts, KEY) == collect_sorted_rows(
            find_alerts(table.read(), as_of, days).closing, KEY
        )
        return set(re.findall("month=(.*?)/", str(alerts.inputFiles())))

    table = NoticeTable(spark, output)
    table.upsert(
        stored(
            spark,
            *(
                make_notice(m, deadline)
                for m in deadlines_by_month
                for deadline in deadlines_by_month[m] + dirty_deadlines
            ),
        )
    )
    assert get_scanned_months(NOW) == {"2026-01", "2026-03"}
    table.upsert(
        stored(
            spark,
            make_notice("2026-02", "2026-04-13T12:00:00"),
            make_notice("2026-01", "2026-01-09"),
        )
    )
    assert get_scanned_months(NOW) == {"2026-01", "2026-02", "2026-03"}
    assert get_scanned_months(datetime(3099, 12, 30), 400) == set(deadlines_by_month)
