import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, md5

from tenderlake.models.labeller import Labeller
from tenderlake.models.recorded import RecordedModel
from tenderlake.plans.categorize import categorize, categorize_runs
from tenderlake.plans.drill import run_with_injected_crashes
from tenderlake.plans.ledger import FailureLedger, LabellingRun
from tenderlake.schema import KEY, NOTICE_COLUMNS, TEXT
from tenderlake.sources.tables import DuplicateKeyError, NoticeTable
from tenderlake.sources.versions import VersionedFolder
from tenderlake.sources.workspace import session_defaults, staged
from tests.building import (
    FOOD,
    HEALTH,
    NOW,
    calls,
    contents,
    notice,
    collect_sorted_rows,
    count_rows_read,
    stored,
)
from tests.stand_ins import CountingModel


def day(offset):
    return NOW + timedelta(days=offset)


@pytest.fixture
def table(spark, tmp_path):
    texts = {None: "broken", "A": f"flaky {FOOD}", "B": HEALTH, "C": FOOD, "D": None}
    seed_df = stored(spark, *(notice(*item) for item in texts.items()))
    return NoticeTable(spark, str(tmp_path / "notices"), seed_df)


@pytest.fixture
def ledger(spark, tmp_path):
    return FailureLedger(spark, str(tmp_path / "ledger"))


def read_ledger_entries(ledger):
    return collect_sorted_rows(
        ledger.read(), KEY, "failures", "last_error", "retry_at", "last_run"
    )


def test_ledger_prevents_failing_notices_from_blocking_batch(
    table, ledger, tmp_path, output
):
    labeller = CountingModel(tmp_path).labeller

    def process_next_key(**options):
        return categorize(table, labeller, output, limit=1, **options).answers.first()[
            KEY
        ]

    assert [process_next_key(), process_next_key()] == [None, None]
    assert [process_next_key(ledger=ledger, as_of=day(5 * n)) for n in range(3)] == [
        None,
        "A",
        "B",
    ]


@pytest.mark.parametrize("runs_per_commit", [2, 30])
def test_retries_back_off_exponentially_and_prioritize_fewest_failures(
    spark, table, ledger, tmp_path, output, runs_per_commit
):
    model = CountingModel(tmp_path)
    original_rows = collect_sorted_rows(table.read(), *NOTICE_COLUMNS)
    schedule = [(0, 2), (1, 1), (2, 2), (2, -1), (5, 0), (6, 0)]
    runs = [
        LabellingRun(f"r{n}", day(offset), limit)
        for n, (offset, limit) in enumerate(schedule)
    ]
    for _ in range(2):
        result = categorize_runs(
            table, model.labeller, ledger, runs, output, runs_per_commit
        )

    assert read_ledger_entries(ledger) == [
        (None, 3, "refused", day(6 + 8), "r5"),
        ("A", 1, "refused", None, "r4"),
        ("B", 0, None, None, "r1"),
        ("C", 0, None, None, "r2"),
    ]
    assert collect_sorted_rows(VersionedFolder(spark, output, "run_counts").read()) == [
        ("r0", 2, 0, 2),
        ("r1", 1, 1, 0),
        ("r2", 2, 1, 1),
        ("r3", 0, 0, 0),
        ("r4", 1, 1, 0),
        ("r5", 1, 0, 1),
    ]
    assert (
        collect_sorted_rows(result.summary) == [(7, 3, 4)] and len(model.prompts) == 7
    )
    assert [label for _, _, label in contents(table.read())] == [
        None,
        FOOD,
        HEALTH,
        FOOD,
        None,
    ]
    assert collect_sorted_rows(table.read(), *NOTICE_COLUMNS) == original_rows


def test_failures_are_recorded_exactly_once_despite_crash_before_either_commit(
    table, ledger, tmp_path, output, monkeypatch
):
    model = CountingModel(tmp_path)

    def run_job(target_table, run_name="monday", day_offset=0):
        return categorize(
            target_table, model.labeller, output, 3, run_name, ledger, day(day_offset)
        )

    def raise_disk_full(name):
        raise OSError("disk full")

    with pytest.raises(RuntimeError, match="had not finished"):
        run_with_injected_crashes(run_job, table, max_stops=0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(ledger.entries.commits, "commit", raise_disk_full)
        run_job(table)
    assert read_ledger_entries(ledger) == []

    assert collect_sorted_rows(run_job(table, "tuesday", 1).answers, KEY) == [("C",)]
    assert collect_sorted_rows(run_job(table).summary) == [(3, 1, 2)]
    assert [row[:2] for row in read_ledger_entries(ledger)] == [
        (None, 1),
        ("A", 1),
        ("B", 0),
        ("C", 0),
    ]
    assert len(model.prompts) == 4 and table.runs() == [
        "monday.labels3",
        "tuesday.labels3",
    ]


def test_limited_run_does_not_shuffle_backlog_or_call_log(spark, ledger, capsys):
    shuffled_row_counts = []

    class ShuffleTrackingModel(RecordedModel):
        def ask(self, prompts, retry=False):
            responses_df = super().ask(prompts, retry)
            responses_df.collect()
            responses_df.explain("formatted")
            row_counts = re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
            )
            shuffled_row_counts.append(sum(map(float, row_counts)))
            return responses_df

    key = md5(col("id").cast("string"))
    backlog_df = spark.range(5000, numPartitions=2).withColumns({KEY: key, TEXT: key})
    call_log_df = backlog_df.selectExpr(
        KEY, "id AS call_id", "NULL::string AS reply", "'quota' error_message"
    )
    runs = [
        LabellingRun(f"r{n}", day(9 * n), limit) for n, limit in enumerate([2, 2, 0, 2])
    ]
    with (
        session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}),
        staged(ledger.queue(backlog_df.select(KEY, TEXT), runs)) as queue_df,
    ):
        ledger.ask(queue_df, runs, Labeller(ShuffleTrackingModel(call_log_df)))
    attempt_counts_df = (
        ledger.attempts_in(ledger.unfolded()).groupBy("last_run", "failures").count()
    )
    assert collect_sorted_rows(attempt_counts_df) == [
        ("r0", 1, 2),
        ("r1", 1, 2),
        ("r2", 1, 4996),
        ("r2", 2, 4),
        ("r3", 2, 2),
    ]
    assert [count < 20 for count in shuffled_row_counts] == [True, True, False, True]


def test_consecutive_runs_do_not_rescan_call_log_or_backlog(spark, ledger):
    row_count = 20_000
    runs = [LabellingRun(f"r{n}", day(n), 2) for n in range(6)]
    backlog_df = spark.range(row_count).selectExpr(
        f"format_string('%05d', id) AS {KEY}",
        f"'text' AS {TEXT}",
        "1L AS questions",
        "1L AS failures",
        "'quota' AS last_error",
        f"timestamp_ntz'{day(1)}' AS retry_at",
    )
    call_log_df = spark.range(row_count).selectExpr(
        f"'00000' AS {KEY}",
        "id AS call_id",
        "NULL::string AS reply",
        "string(id) AS error_message",
    )
    labeller = Labeller(RecordedModel(call_log_df))
    with staged(backlog_df) as queue_df:
        labeller.label(queue_df.limit(1), keep=["questions"]).collect()
        assert (
            count_rows_read(spark, lambda: ledger.ask(queue_df, runs, labeller))
            < 4 * row_count
        )
    assert collect_sorted_rows(
        ledger.attempts_in(ledger.unfolded()), KEY, "last_run", "last_error"
    ) == [(f"{n:05d}", f"r{n // 2 + 1}", "no reply" if n else "1") for n in range(10)]


def test_batched_runs_match_individually_committed_runs(spark, tmp_path):
    texts = {
        None: "x",
        "": "x",
        "A": "x",
        "B": "x",
        "C": None,
        "D": "x",
        "E": "x",
        "F": "x",
    }
    failed_calls = [
        (key, None) for key in (None, "", "A", None, "A", "C", "D", "E", "unknown")
    ]
    call_log_df = calls(
        spark, *failed_calls, (None, FOOD), ("", ""), ("A", HEALTH), ("F", FOOD)
    )
    labeller = Labeller(RecordedModel(call_log_df.union(call_log_df)))
    schedule = [(0, 0), (1, -1), (3, 2), (2, 1), (9, 1), (9, 0), (30, 3), (90, 3)]
    runs = [
        LabellingRun(f"r{n}", day(offset), limit)
        for n, (offset, limit) in enumerate(schedule)
    ]

    def run_schedule(runs_per_commit):
        output_dir = f"{tmp_path}/{runs_per_commit}"
        seed_df = stored(spark, *(notice(*item) for item in texts.items()))
        table = NoticeTable(spark, f"{output_dir}/table", seed_df)
        ledger = FailureLedger(spark, output_dir)
        result = categorize_runs(
            table, labeller, ledger, runs, output_dir, runs_per_commit
        )
        return (
            collect_sorted_rows(result.answers),
            read_ledger_entries(ledger),
            contents(table.read()),
        )

    batched_result = run_schedule(30)
    assert batched_result == run_schedule(1)
    assert [label for *_, label in batched_result[2]] == [
        FOOD,
        "Outros",
        HEALTH,
        *[None] * 4,
        FOOD,
    ]


def test_rejects_invalid_arguments_before_writing(
    spark, table, ledger, tmp_path, output
):
    labeller = CountingModel(tmp_path).labeller
    run = LabellingRun("monday", NOW)
    duplicate_key_table = NoticeTable(
        spark, f"{output}/other", stored(spark, notice("A"), notice("A"))
    )
    with pytest.raises(DuplicateKeyError):
        categorize(duplicate_key_table, labeller, output, ledger=ledger)
    for invalid_call in (
        lambda: categorize(table, None, output, ledger=ledger),
        lambda: categorize(table, labeller, output, -1, ledger=ledger),
        lambda: categorize_runs(table, labeller, ledger, [run, run], output),
        lambda: LabellingRun("a/b", NOW),
    ):
        with pytest.raises(ValueError):
            invalid_call()
    assert [path.name for path in Path(tmp_path).iterdir()] == ["calls.log"]
