"""Tests for report edge cases, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

from tenderlake.operators.normalize import normalize
from tenderlake.plans import history, labels, market, runs
from tenderlake.schema import FLOW_RUNS
from tests.building import (
    FOOD,
    HEALTH,
    NOW,
    make_df,
    notice,
    page,
    pages,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    sent,
    stored,
)


def hours_from_now(hours):
    return NOW + timedelta(hours=hours)


def closing(key, deadline, **fields):
    return make_record(key, dataencerramentoproposta=deadline, **fields)


def test_new_version_is_created_only_on_content_change_including_reverts(spark):
    revisions = [
        {"objetocompra": "a", "valortotalestimado": "0"},
        {"objetocompra": " a\n", "valortotalestimado": "-0.0"},
        {"processo": "a", "valortotalestimado": "0"},
        {"objetocompra": "a", "valortotalestimado": "0"},
    ]
    raw_records = [
        make_record("A") | fields | {"received_at": hours_from_now(n)}
        for n, fields in enumerate(revisions)
    ]
    versions = history.notice_versions(
        make_raw_df(spark, *raw_records, make_record(None, "keyless"))
    )
    assert collect_sorted_rows(
        versions, "version_no", "valid_from", "valid_to", "deliveries"
    ) == [
        (1, hours_from_now(0), hours_from_now(2), 2),
        (2, hours_from_now(2), hours_from_now(3), 1),
        (3, hours_from_now(3), None, 1),
    ]


def test_classifies_all_deadline_change_kinds(spark):
    deadlines = [
        None,
        "2026-04-10",
        "2026-04-12",
        "2026-04-12T09",
        "2026-04-11",
        "?",
        None,
        None,
    ]
    records = normalize(
        make_raw_df(spark, *(closing("A", deadline) for deadline in deadlines))
    )
    assert collect_sorted_rows(
        history.find_deadline_changes(records), "record_id", "shift_days", "change_kind"
    ) == [
        (2, None, "set"),
        (3, 2, "extended"),
        (4, 0, "same_day"),
        (5, -1, "shortened"),
        (6, None, "removed"),
        (7, None, "unreadable"),
    ]


def test_status_duration_is_measured_from_first_consecutive_record(spark):
    statuses = {0: "1", 1: "n/d", 2: "1", 6: "4", 5: "1"}
    raw_records = [
        make_record("A", situacaocompraid=s, received_at=hours_from_now(n))
        for n, s in statuses.items()
    ]
    transitions_df = history.summarize_status_transitions(
        normalize(make_raw_df(spark, *raw_records))
    )
    assert collect_sorted_rows(transitions_df) == [
        (1, 4, 1, 1, 6.0),
        (4, 1, 1, 1, -1.0),
    ]


def test_change_feed_lists_columns_overwritten_by_nulls(spark):
    existing_df = stored(
        spark, notice("A", "a", orgao_entidade={"cnpj": "007"}), notice("B", "b")
    )
    changes_df = history.change_feed(
        existing_df,
        make_raw_df(
            spark, make_record("A", "A"), make_record("B", " b"), make_record("C")
        ),
    )
    assert collect_sorted_rows(changes_df) == [
        ("A", "updated", 1, "objeto_compra,orgao_entidade_cnpj", "orgao_entidade_cnpj"),
        ("C", "inserted", 3, "", ""),
    ]


def test_alerts_use_only_records_available_as_of_each_run(spark):
    run_rows = [{"run_id": n, "as_of": datetime(2026, 3, n)} for n in (1, 2, 4)]
    early_arrival = {"received_at": datetime(2026, 3, 1)}
    raw_df = make_raw_df(
        spark,
        closing("extended", "2026-03-06", **early_arrival),
        closing("extended", "2026-03-30", run_id=3, **early_arrival),
        closing("too far", "2026-03-20", run_id=2, **early_arrival),
        closing("late", "2026-03-05", run_id=5),
    )
    records = normalize(raw_df)
    flow_runs = make_df(spark, FLOW_RUNS, run_rows)
    alerts_per_run = collect_sorted_rows(runs.alert_history(records, flow_runs))
    assert alerts_per_run == [(1, 1, 1, 1), (2, 2, 1, 0), (4, 2, 0, 0)]
    assert collect_sorted_rows(
        runs.find_missed_alerts(records, flow_runs, NOW), "numero_controle", "reason"
    ) == [
        ("late", "arrived_late"),
        ("too far", "not_covered"),
    ]


def test_search_requires_whole_word_match_for_all_terms(spark):
    texts = {
        "A": "Escolar: TRANSPORTE, transporte",
        "B": "transportes escolar",
        "C": None,
    }
    notices = [
        notice(key, texts[key], data_encerramento_proposta="2026-05-01")
        for key in texts
    ]
    matches_df = market.search_open(
        stored(spark, *notices), ["transpórte escolar", "?"], NOW
    )
    assert collect_sorted_rows(matches_df, "numero_controle", "hits") == [("A", 3)]


def test_label_reuse_breaks_ties_by_segment_order(spark):
    labelled_notices = [
        notice(str(n), "Gás", label)
        for n, label in enumerate([HEALTH, FOOD, "unknown"])
    ]
    notices = stored(spark, *labelled_notices, notice("A", "GÁS"), notice("B", "gas"))
    reused_labels_df = labels.labels_from_same_text(notices)
    assert collect_sorted_rows(reused_labels_df) == [
        ("A", FOOD, 2, 1),
        ("B", None, 0, 0),
    ]


def test_closed_notices_count_toward_backlog_queue_position(spark):
    deadlines = {
        "A": "2026-01-01",
        "B": "2026-04-07",
        "C": "2026-04-07",
        "D": "2026-04-09",
    }
    notices = [
        notice(key, "x", data_encerramento_proposta=deadlines[key]) for key in deadlines
    ]
    expiring_df = labels.find_expiring_backlog(
        stored(spark, *notices), NOW, batch_size=1
    )
    assert collect_sorted_rows(expiring_df) == [("C", "2026-04-07", 1, 2)]
