from pathlib import Path

import pytest

from tenderlake.learning.classifier import label_with_saved_model, train_and_save_model
from tenderlake.plans.categorize import (
    categorize,
    store_labels,
    work_off_backlog,
    write_back_replies,
)
from tenderlake.plans.drill import run_with_injected_crashes
from tenderlake.plans.labels import labels_from_same_text
from tenderlake.schema import KEY, LABEL, NOTICE_COLUMNS
from tenderlake.sources.tables import NoticeTable
from tests.building import (
    BUILDING,
    FOOD,
    HEALTH,
    calls,
    contents,
    notice,
    collect_sorted_rows,
    stored,
)
from tests.stand_ins import CountingModel


@pytest.fixture
def table(spark, tmp_path):
    seed_df = stored(
        spark,
        notice(None, FOOD),
        notice("A", "broken"),
        notice("B", HEALTH, valor_total_estimado=1.5),
        notice("C", f"flaky {FOOD}"),
        notice("D", None),
        notice("E", FOOD, BUILDING),
    )
    return NoticeTable(spark, str(tmp_path / "notices"), seed_df)


def labels(table):
    return [label for _, _, label in contents(table.read())]


def test_categorize_calls_model_once_per_notice_and_leaves_failures_pending(
    table, tmp_path, output
):
    model = CountingModel(tmp_path)
    original_rows = collect_sorted_rows(table.read(), *NOTICE_COLUMNS)
    result = categorize(table, model.labeller, output, limit=3)
    assert collect_sorted_rows(result.summary) == [(3, 2, 1)]
    assert collect_sorted_rows(result.failures) == [("A", "broken", "refused", 1)]
    assert labels(table) == [FOOD, None, HEALTH, None, None, BUILDING]
    assert model.prompts == [FOOD, HEALTH, "broken"]

    assert collect_sorted_rows(
        categorize(table, model.labeller, output, limit=0).summary
    ) == [(2, 0, 2)]
    assert collect_sorted_rows(table.read(), *NOTICE_COLUMNS) == original_rows


def test_invalid_arguments_are_rejected_before_any_write(table, tmp_path, output):
    for labeller, limit in [(None, 50), (CountingModel(tmp_path).labeller, -1)]:
        for job in (categorize, work_off_backlog):
            with pytest.raises(ValueError):
                job(table, labeller, output, limit)
    assert not table.runs() and not Path(output).exists()


@pytest.mark.parametrize("notices_per_step", [0, 3])
def test_backlog_retries_failures_and_does_not_repeat_calls_after_crash(
    table, tmp_path, output, notices_per_step
):
    model = CountingModel(tmp_path)

    def run_backlog(target):
        return work_off_backlog(
            target, model.labeller, output, notices_per_step, "april"
        )

    assert run_with_injected_crashes(run_backlog, table)
    assert collect_sorted_rows(
        run_backlog(table).answers, "numero_controle", "outcome", "calls_made"
    ) == [
        (None, "labelled", 1),
        ("A", "set_aside", 3),
        ("B", "labelled", 1),
        ("C", "labelled", 2),
    ]
    assert labels(table) == [FOOD, None, HEALTH, FOOD, None, BUILDING]
    assert len(model.prompts) == 7


def test_resumed_backlog_keeps_original_batching(table, tmp_path, output):
    model = CountingModel(tmp_path)

    def run_backlog(target, notices_per_step=2):
        return work_off_backlog(
            target, model.labeller, output, notices_per_step, "april", 1
        )

    with pytest.raises(RuntimeError, match="had not finished"):
        run_with_injected_crashes(run_backlog, table, max_stops=0)
    assert collect_sorted_rows(run_backlog(table, notices_per_step=0).summary) == [
        (4, 3, 1)
    ]
    assert labels(table) == [FOOD, None, HEALTH, FOOD, None, BUILDING]


def test_new_backlog_run_reuses_answers_from_crashed_run(table, tmp_path, output):
    model = CountingModel(tmp_path)
    with pytest.raises(RuntimeError, match="had not finished"):
        run_with_injected_crashes(
            lambda t: work_off_backlog(t, model.labeller, output), table, max_stops=0
        )
    second_run = work_off_backlog(table, model.labeller, output)
    assert collect_sorted_rows(second_run.answers, "numero_controle") == [("A",)]
    assert labels(table) == [FOOD, None, HEALTH, FOOD, None, BUILDING]


def test_null_key_rows_are_labelled_from_their_own_text(spark, tmp_path, output):
    seed_df = stored(
        spark, notice(None, FOOD), notice(None, FOOD, BUILDING), notice(None, HEALTH)
    )
    table = NoticeTable(spark, str(tmp_path / "notices"), seed_df)
    for _ in range(2):
        categorize(table, CountingModel(tmp_path).labeller, output, limit=1)
    assert labels(table) == [FOOD, BUILDING, HEALTH]


def test_reused_and_predicted_labels_apply_only_to_pending_notices(table, output):
    store_labels(table, labels_from_same_text(table.read()))
    assert labels(table) == [BUILDING, None, None, None, None, BUILDING]

    train_and_save_model(table.read().replace(BUILDING, HEALTH, LABEL), output)
    predictions = label_with_saved_model(table.read(), output, id_column=KEY)
    store_labels(table, predictions.rows.withColumnRenamed("predicted_label", LABEL))
    assert labels(table) == [BUILDING, HEALTH, HEALTH, HEALTH, None, BUILDING]


def test_write_back_replies_updates_only_labels(spark, table):
    call_log_df = calls(
        spark, ("E", FOOD), ("E", HEALTH), ("E", None), ("unknown", FOOD), (None, "?")
    )
    original_rows = collect_sorted_rows(table.read(), *NOTICE_COLUMNS)
    for _ in range(2):
        write_back_replies(table, call_log_df)
        assert labels(table) == ["Outros", None, None, None, None, HEALTH]
    assert collect_sorted_rows(table.read(), *NOTICE_COLUMNS) == original_rows


def test_backlog_reads_table_once_regardless_of_step_count(
    table, tmp_path, output, monkeypatch
):
    read_calls, original_read = [], table.read
    monkeypatch.setattr(
        table, "read", lambda: read_calls.append("table") or original_read()
    )
    work_off_backlog(
        table, CountingModel(tmp_path).labeller, output, 1, "april", steps_per_commit=3
    )
    assert table.runs() == ["april.backlog3", "april.backlog4"]
    assert len(read_calls) == 1
    assert labels(table) == [FOOD, None, HEALTH, FOOD, None, BUILDING]
