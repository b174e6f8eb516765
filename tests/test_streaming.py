"""Tests for the streaming jobs, using out-of-order batches and restarts between batches."""

import os
import re
import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tenderlake.arguments import Request
from tenderlake.operators.normalize import normalize
from tenderlake.plans.ingest import ingest
from tenderlake.queries import setup, streams
from tenderlake.sources.dataset import SCHEMAS, Dataset
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.tables import KeyedTable, NoticeTable
from tenderlake.sources.transports import RecordedTransport
from tenderlake.sources.versions import VersionedFolder
from tenderlake.streaming import health, notices, totals
from tenderlake.streaming.ingest import ingest_stream, replay_archive
from tests import messy_tables
from tests.building import (
    BUILDING,
    FOOD,
    HEALTH,
    NOW,
    make_arrow_table,
    body,
    contents,
    notice,
    page,
    pages,
    make_record,
    collect_sorted_rows,
    sent,
    stored,
)
from tests.comparing import assert_matches_sql, connect
from tests.stand_ins import CountingModel


class Feed:
    """File-based streaming source tables that tests append to one batch at a time."""

    def __init__(self, spark, folder: Path) -> None:
        self.tables = Dataset(spark, str(folder))
        for table_name in SCHEMAS:
            (folder / f"{table_name}.parquet").mkdir(parents=True)

    def add(self, table_name: str, rows: list[dict]) -> None:
        folder = Path(self.tables.folder, f"{table_name}.parquet")
        file = folder / f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), file)

    def add_records(self, records_by_id: dict[int, dict]) -> None:
        metadata = {"run_id": 1, "received_at": NOW}
        self.add(
            "raw_notices",
            [{"record_id": n, **metadata, **row} for n, row in records_by_id.items()],
        )

    @property
    def records(self):
        return normalize(self.tables.stream("raw_notices"))

    @property
    def calls(self):
        return self.tables.stream("model_replies")


def remove_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the sink wrote a batch."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


JOBS = {
    "alerts": (
        lambda feed, setup_args, output: notices.alert_on_arrival(feed.records, output),
        streams.STREAM_DEADLINE_ALERTS_SQL,
    ),
    "publications": (
        lambda feed, setup_args, output: totals.count_publications(
            feed.records, output
        ),
        streams.STREAM_DAILY_PUBLICATIONS_SQL,
    ),
    "open totals": (
        lambda feed, setup_args, output: totals.track_open_totals(
            feed.records, NOW, output
        ),
        streams.STREAM_OPEN_TOTALS_SQL,
    ),
    "labels": (
        lambda feed, setup_args, output: notices.label_on_arrival(
            feed.records,
            setup.stored(*setup_args),
            setup.create_recorded_labeller(*setup_args),
            output,
        ),
        streams.STREAM_CATEGORIZE_SQL,
    ),
    "time to label": (
        lambda feed, setup_args, output: health.track_time_to_label(
            feed.records, feed.calls, output
        ),
        streams.STREAM_TIME_TO_LABEL_SQL,
    ),
    "fetch health": (
        lambda feed, setup_args, output: health.monitor_fetch_health(
            feed.tables.stream("api_pages"), output
        ),
        streams.STREAM_FETCH_HEALTH_SQL,
    ),
    "model health": (
        lambda feed, setup_args, output: health.monitor_model_health(
            feed.calls, output
        ),
        streams.STREAM_MODEL_HEALTH_SQL,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_batching_order_restarts_and_replays(
    spark, messy, tmp_path, output, name
):
    build_job, reference_sql = JOBS[name]
    feed = Feed(spark, tmp_path / "feed")
    rows_by_table = messy_tables.tables()
    for rows in rows_by_table.values():
        Random(1).shuffle(rows)
    for batch in range(3):
        for table in ("raw_notices", "model_replies", "api_pages"):
            feed.add(table, rows_by_table[table][batch::3])
        result = build_job(feed, (spark, messy), output).catch_up()
        if batch == 1:
            remove_last_commit(output)
    assert_matches_sql(
        result.select(*connect(messy).sql(reference_sql).columns), reference_sql, messy
    )


def test_new_notice_is_emitted_once_with_first_record(spark, tmp_path, output):
    feed = Feed(spark, tmp_path / "feed")
    existing_df = stored(spark, notice("A"))
    feed.add_records(
        {
            4: make_record("B", "second"),
            3: make_record(" B", "first"),
            2: make_record("A"),
        }
    )
    notices.announce_new_notices(feed.records, existing_df, output).catch_up()
    remove_last_commit(output)
    feed.add_records(
        {
            1: make_record("B", "weeks late"),
            5: make_record("C", "new"),
            6: make_record(""),
        }
    )
    new_notices_df = notices.announce_new_notices(
        feed.records, existing_df, output
    ).catch_up()
    assert collect_sorted_rows(
        new_notices_df, "numero_controle", "record_id", "objeto_compra"
    ) == [
        ("B", 3, "first"),
        ("C", 5, "new"),
    ]


def test_model_is_called_once_per_notice_and_skips_labelled_notices(
    spark, tmp_path, output
):
    feed = Feed(spark, tmp_path / "feed")
    model = CountingModel(tmp_path)
    existing_df = stored(spark, notice("A", "a", BUILDING), notice("B", "b"))
    feed.add_records(
        {1: make_record("A", FOOD), 2: make_record("B", "broken"), 3: make_record("C")}
    )
    notices.label_on_arrival(
        feed.records, existing_df, model.labeller, output
    ).catch_up()
    remove_last_commit(output)
    feed.add_records(
        {
            4: make_record("B", FOOD),
            5: make_record("C", HEALTH),
            6: make_record("C", FOOD),
        }
    )
    outcomes_df = notices.label_on_arrival(
        feed.records, existing_df, model.labeller, output
    ).catch_up()
    assert collect_sorted_rows(outcomes_df) == [
        ("A", "kept", BUILDING, None),
        ("B", "error", None, "refused"),
        ("C", "labelled", HEALTH, None),
    ]
    assert model.prompts == [HEALTH, "broken"]


def test_job_runs_with_processing_time_trigger_and_preserves_session_conf(
    spark, tmp_path, output
):
    feed = Feed(spark, tmp_path / "feed")
    original_conf = spark.conf.getAll
    job = notices.alert_on_arrival(feed.records, output)
    query = job.start("100 milliseconds")
    try:
        feed.add_records(
            {1: make_record("A", "text", dataencerramentoproposta="2026-04-07")}
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "numero_controle", "objeto_compra") == [
        ("A", "text")
    ]
    assert spark.conf.getAll == original_conf


def test_ingest_is_incremental_and_idempotent_on_replay(spark, tmp_path, output):
    landing = PageLanding(spark, str(tmp_path / "landing"))
    table = NoticeTable(
        spark, str(tmp_path / "notices"), stored(spark, notice("A", "old", FOOD))
    )
    archive = pages(
        spark,
        page(body(sent("A", "1"), sent("B", "1"))),
        page(body(sent("B", "2")), scan_id=2, run_id=2),
        page(body(sent("C", "2")), scan_id=3, run_id=2, http_status=500),
    )
    landing.land(archive.where("run_id = 1"))
    ingest_stream(landing, table, output).catch_up()
    remove_last_commit(output)

    final_df = replay_archive(archive, landing, table, output, deliveries=3)

    assert contents(final_df) == [("A", "1", FOOD), ("B", "2", None)]
    assert landing.read().count() == 3
    assert table.runs() == ["batch0", "batch0", "batch1"]
    latest_scans = VersionedFolder(spark, output, "scans").read()
    assert collect_sorted_rows(latest_scans, "scan_id", "failure") == [
        (2, None),
        (3, "http_error"),
    ]


def backdate_files(folder: Path, pattern: str) -> None:
    month_ago = time.time() - 30 * 24 * 3600
    for file in folder.glob(pattern):
        os.utime(file, (month_ago, month_ago))


def test_single_catch_up_ingests_backlog_in_batches_of_complete_runs(
    spark, tmp_path, output
):
    landing = PageLanding(spark, str(tmp_path / "landing"))
    stream_table, batch_table = (
        NoticeTable(spark, str(tmp_path / name)) for name in ("stream", "batch")
    )

    def land_run(run_id):
        ids = {"run_id": run_id, "scan_id": run_id}
        first_page = page(
            body(sent("A", str(run_id)), left=1), page_id=2 * run_id, **ids
        )
        second_page = page(
            body(sent(f"K{run_id % 3}", str(run_id))), 2, page_id=2 * run_id + 1, **ids
        )
        landing.land(
            pages(spark, first_page, second_page).repartitionByRange(2, "pagina")
        )

    for run_id in range(1, 11):
        land_run(run_id)
    backdate_files(tmp_path, "landing/00000[79]/*")
    ingest_stream(landing, stream_table, output, deliveries_per_batch=4).catch_up()
    ingest(RecordedTransport(landing.read()), Request(), batch_table, f"{output}-batch")
    assert collect_sorted_rows(stream_table.read()) == collect_sorted_rows(
        batch_table.read()
    )
    assert [text for _, text, _ in contents(stream_table.read())] == [
        "10",
        "9",
        "10",
        "8",
    ]

    remove_last_commit(output)
    land_run(11)
    ingest_stream(landing, stream_table, output, deliveries_per_batch=4).catch_up()
    reports = VersionedFolder(spark, output, "scans").versions()
    assert [
        collect_sorted_rows(spark.read.parquet(report.path), "run_id", "records")
        for report in reports
    ] == [
        [(run_id, 2) for run_id in run_ids]
        for run_ids in ([1, 2, 3, 4], [5, 6, 7, 8], [9, 10], [9, 10], [11])
    ]


def test_deduplication_state_excludes_notice_text(spark, tmp_path, output):
    feed = Feed(spark, tmp_path / "feed")
    feed.add_records({1: make_record("A", "a long description")})
    new_notices_df = notices.announce_new_notices(
        feed.records, stored(spark), output
    ).catch_up()
    state = spark.read.format("statestore").load(f"{output}/checkpoint").collect()
    assert "description" in str(new_notices_df.collect())
    assert len(state) == 1 and "description" not in str(state)


def test_files_with_old_modification_times_are_read_after_restart(
    spark, tmp_path, output
):
    feed = Feed(spark, tmp_path / "feed")
    landing = PageLanding(spark, str(tmp_path / "landing"))
    table = NoticeTable(spark, str(tmp_path / "notices"))
    for i, key in enumerate("AB", 1):
        feed.add_records({i: make_record(key)})
        landing.land(pages(spark, page(body(sent(key)), run_id=i)))
        backdate_files(tmp_path, "feed/raw_notices.parquet/1.parquet")
        backdate_files(tmp_path, "landing/000002/*")
        new_notices_df = notices.announce_new_notices(
            feed.records, stored(spark), output
        ).catch_up()
        ingested_df = ingest_stream(landing, table, f"{output}-ingest").catch_up()
    for result in (new_notices_df, ingested_df):
        assert collect_sorted_rows(result, "numero_controle") == [("A",), ("B",)]


@pytest.mark.parametrize(
    "name", ["announcements", "labels", "open totals", "time to label"]
)
def test_tenth_batch_does_not_read_or_rewrite_earlier_output(
    spark, messy, tmp_path, output, name
):
    feed = Feed(spark, tmp_path / "feed")
    if name == "announcements":
        job = notices.announce_new_notices(feed.records, stored(spark), output)
    else:
        job = JOBS[name][0](feed, (spark, messy), output)

    def process_batch(batch_id):
        feed.add_records(
            {
                batch_id: make_record(
                    f"K{batch_id}", "text", dataencerramentoproposta="2026-05-01"
                )
            }
        )
        query.processAllAvailable()

    query = job.start("10 milliseconds")
    try:
        for batch_id in range(9):
            process_batch(batch_id)
        # Exclude the last batch's running sums: they are only a few rows regardless of history.
        part_files = [
            file
            for file in Path(output).rglob("part-*")
            if "/sums/00000008/" not in str(file)
        ]
        bytes_by_file = {file: file.read_bytes() for file in part_files}
        for file in bytes_by_file:
            file.write_bytes(b"unreadable")
        process_batch(9)
    finally:
        query.stop()
    assert len(bytes_by_file) >= 9 and {
        file.read_bytes() for file in bytes_by_file
    } == {b"unreadable"}
    for file, content in bytes_by_file.items():
        file.write_bytes(content)
    assert (
        sum(row.asDict().get("open_notices", 1) for row in job.result().collect()) == 10
    )


def test_retracting_large_amount_preserves_precision_of_small_amounts(
    spark, tmp_path, output
):
    def make_priced_record(key, amount, deadline="2026-05-01"):
        return make_record(
            key, valortotalestimado=amount, dataencerramentoproposta=deadline
        )

    feed = Feed(spark, tmp_path / "feed")
    feed.add_records(
        {2: make_priced_record("A", "1e300"), 3: make_priced_record("B", "0.1")}
    )
    totals.track_open_totals(feed.records, NOW, output).catch_up()
    feed.add_records(
        {
            4: make_priced_record("A", "1e300", "2026-01-01"),
            1: make_priced_record("B", "7"),
        }
    )
    assert collect_sorted_rows(
        totals.track_open_totals(feed.records, NOW, output).catch_up()
    ) == [(None, 1, 0.1)]


def make_opportunity_record(key, state, amount, deadline="2026-05-01"):
    fields = {"valortotalestimado": amount, "dataencerramentoproposta": deadline}
    return make_record(key, unidadeorgao={"ufsigla": state}, **fields)


def test_open_totals_reflect_updates_across_failure_and_compaction(
    spark, tmp_path, output, monkeypatch
):
    def catch_up():
        return collect_sorted_rows(
            totals.track_open_totals(feed.records, NOW, output, 2).catch_up()
        )

    def fail_update(*_):
        raise OSError("stopped between the sums and the table")

    feed = Feed(spark, tmp_path / "feed")
    feed.add_records(
        {
            10: make_opportunity_record("A", "SP", "1"),
            11: make_opportunity_record("B", "SP", "2"),
        }
    )
    assert catch_up() == [("SP", 2, 3.0)]
    feed.add_records(
        {
            20: make_opportunity_record("A", "SP", "1"),
            21: make_opportunity_record("C", "RJ", None),
        }
    )
    assert catch_up() == [("RJ", 1, 0.0), ("SP", 2, 3.0)]

    moved_record = make_opportunity_record("A", "RJ", "8")
    closed_record = make_opportunity_record("B", "SP", "2", "2026-01-01")
    feed.add_records(
        {
            30: moved_record,
            31: closed_record,
            1: make_opportunity_record("C", "BA", "64"),
        }
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="between the sums"
    ):
        patch.setattr(KeyedTable, "update", fail_update)
        catch_up()
    assert catch_up() == [("RJ", 2, 8.0)]
    feed.add_records({30: moved_record, 40: make_opportunity_record("B", "SP", "16")})
    assert catch_up() == [("RJ", 2, 8.0), ("SP", 1, 16.0)]


def test_open_totals_preserve_full_precision_without_python_udfs(
    spark, tmp_path, output, capsys
):
    amounts = [
        0.0,
        5e-324,
        -0.1,
        1 - 2**-53,
        2.0**60 - 128,
        2.0**60,
        1.7976931348623157e308,
    ]
    feed = Feed(spark, tmp_path / "feed")
    feed.add_records(
        {
            n: make_opportunity_record(f"K{n}", str(n), repr(value))
            for n, value in enumerate(amounts)
        }
    )
    job = totals.track_open_totals(feed.records, NOW, output)
    query = job.start("10 milliseconds")
    try:
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Python|Pandas|Arrow", plan)
    assert collect_sorted_rows(job.result()) == [
        (str(n), 1, value) for n, value in enumerate(amounts)
    ]


def test_late_record_with_earlier_timestamp_shifts_time_to_label_window(
    spark, tmp_path, output
):
    def create_csv_stream(name, columns):
        (tmp_path / name).mkdir()
        schema = f"numero_controle string, {columns}"
        return spark.readStream.schema(schema).csv(str(tmp_path / name))

    job = health.track_time_to_label(
        create_csv_stream("records", "received_at timestamp_ntz"),
        create_csv_stream("calls", "called_at timestamp_ntz, reply string"),
        output,
    )

    def collect_wait_seconds():
        return dict(job.catch_up().select("numero_controle", "wait_seconds").collect())

    calls = [f"A,2026-03-{day:02d}T23:00:00,x" for day in (7, 9, 20, 21)]
    (tmp_path / "calls/1.csv").write_text(
        "\n".join([*calls, "B,2026-03-09T23:00:01,x"])
    )
    (tmp_path / "records/1.csv").write_text(
        "A,2026-03-20T22:59:00\nB,2026-03-09T23:00:01"
    )
    assert collect_wait_seconds() == {"A": 60, "B": 0}
    (tmp_path / "records/2.csv").write_text(
        "A,2026-03-08T23:00:00\nB,2026-03-08T23:00:00"
    )
    assert collect_wait_seconds() == {"A": 24 * 3600, "B": None}
