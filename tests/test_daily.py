from pathlib import Path

import pytest

from tenderlake.plans.alerts import find_alerts
from tenderlake.plans.comparison import compare_days
from tenderlake.plans.daily import run_daily
from tenderlake.plans.digest import publish_digest
from tenderlake.plans.drill import run_with_injected_crashes
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import RecordedTransport
from tenderlake.sources.versions import VersionedFolder
from tests.building import (
    HEALTH,
    NOW,
    body,
    contents,
    notice,
    page,
    pages,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    sent,
    stored,
)
from tests.stand_ins import CountingModel


def test_deadlines_are_compared_as_strings(spark):
    in_window = [
        "2026-04-06T12:00:00",
        "2026-04-08junk",
        "2026-04-13",
        "2026-04-13T12:00:00",
    ]
    out_of_window = [
        "2026-04-13T12:00:00Z",
        "2026-04-06 15:00:00",
        "2026-04-06",
        "",
        None,
    ]
    notices = [
        notice(text, data_encerramento_proposta=text)
        for text in out_of_window + in_window[::-1]
    ]
    ranked = find_alerts(stored(spark, *notices), NOW).ranked.collect()
    assert [(row.alert_rank, row.numero_controle) for row in ranked] == list(
        enumerate(in_window, 1)
    )
    assert ranked[0].unidade_orgao.asDict() == {
        "municipio_nome": None,
        "uf_sigla": None,
    }


def test_alert_lines_use_defaults_and_truncate_by_code_point(spark):
    deadline = {"data_encerramento_proposta": "2026-04-07"}
    details = {"valor_total_estimado": -1234.5, "unidade_orgao": {"uf_sigla": "XA"}}
    notices_df = stored(
        spark, notice("A", **deadline), notice("B", "😀" * 80, **deadline, **details)
    )
    assert collect_sorted_rows(find_alerts(notices_df, NOW).lines) == [
        ("A", "  [??] N/A", "        Encerra: 2026-04-07  |  Valor est.: R$ 0.00"),
        (
            "B",
            "  [XA] " + "😀" * 70,
            "        Encerra: 2026-04-07  |  Valor est.: R$ -1,234.50",
        ),
    ]


def test_empty_table_returns_zero_counts(spark):
    assert collect_sorted_rows(find_alerts(stored(spark)).summary) == [(0,)]
    assert collect_sorted_rows(compare_days(stored(spark)).summary) == [
        (0, 0, 0, 0, "")
    ]


def test_compare_days_uses_distinct_keys(spark):
    new_keys = [f"N{i:02d}" for i in range(12)]
    keys_by_day = {
        "2026-04-05T23:00": ["A", "B"],
        "2026-04-06x": ["B", None, "", *new_keys[::-1], "N11"],
    }
    notices = [
        notice(key, data_publicacao=day)
        for day, keys in keys_by_day.items()
        for key in keys
    ]
    comparison = compare_days(stored(spark, *notices), NOW)
    assert collect_sorted_rows(comparison.summary) == [
        (2, 13, 12, 1, ",".join(new_keys[:10]))
    ]
    assert collect_sorted_rows(
        comparison.sample, "numero_controle", "display_line"
    ) == [(key, "    [??] N/A  |  R$ 0.00") for key in new_keys[:10]]


@pytest.mark.parametrize(
    "wrong",
    [
        {"labeller": None},
        {"limit": -1},
        {"alert_days": -1},
        {"start": "2026-04-05"},
        {"start": "20260407"},
        {"run": "a/b"},
        {"output": ""},
    ],
)
def test_daily_run_validates_all_arguments_before_any_write(
    spark, tmp_path, output, wrong
):
    table = NoticeTable(spark, f"{output}/notices")
    valid_kwargs = {
        "labeller": CountingModel(tmp_path).labeller,
        "output": output,
        "as_of": NOW,
    }
    transport = RecordedTransport(pages(spark, page(body(sent("A")))))
    with pytest.raises(ValueError):
        run_daily(transport, table, **valid_kwargs | wrong)
    assert not Path(output).exists()


def test_daily_run_recovers_from_crash_before_each_commit(spark, tmp_path, output):
    date_fields = {
        "dataPublicacao": "2026-04-06",
        "dataEncerramentoProposta": "2026-04-07",
    }
    payload = body(sent("B", HEALTH, **date_fields), sent("C", "c"))
    transport = RecordedTransport(pages(spark, page(payload)))
    table = NoticeTable(
        spark, f"{output}/notices", stored(spark, notice("A", "broken"))
    )
    model, snapshots = CountingModel(tmp_path), []

    def run_pipeline(target):
        return run_daily(transport, target, model.labeller, output, as_of=NOW, limit=2)

    run_with_injected_crashes(
        run_pipeline, table, after_stop=lambda: snapshots.append(contents(table.read()))
    )

    assert snapshots == [
        [("A", "broken", None)],
        [("A", "broken", None), ("B", HEALTH, None), ("C", "c", None)],
    ]
    report = run_pipeline(table)
    assert contents(table.read()) == [
        ("A", "broken", None),
        ("B", HEALTH, HEALTH),
        ("C", "c", None),
    ]
    assert model.prompts == [HEALTH, "broken"]
    assert collect_sorted_rows(report.summary) == [
        ("20260405 → 20260406", 2, 2, 2, 1, 0, 1, 1, 0, 2, 1, 1)
    ]
    assert collect_sorted_rows(report.alerts, "numero_controle") == [("B",)]
    assert collect_sorted_rows(report.new_notices, "numero_controle") == [("B",)]
    assert len(list(Path(output, "notices").iterdir())) == 2 * len(table.runs()) == 4


def test_publish_digest_partitions_by_segment_and_is_idempotent(
    spark, tmp_path, output
):
    common_fields = {
        "dataencerramentoproposta": "2026-04-07",
        "valortotalestimado": "2",
    }
    texts = {None: HEALTH, "A": HEALTH, "B": "broken"}
    raw_df = make_raw_df(
        spark, *(make_record(key, text, **common_fields) for key, text in texts.items())
    )
    table = NoticeTable(spark, f"{output}/notices")
    for _ in range(2):
        digest_df = publish_digest(
            raw_df, table, CountingModel(tmp_path).labeller, output, NOW
        )
    assert collect_sorted_rows(digest_df) == [
        (None, None, 1, 0, 2.0, "2026-04-07", "B"),
        (HEALTH, None, 2, 0, 4.0, "2026-04-07", "A"),
    ]
    partition_dirs = Path(VersionedFolder(spark, output, "digest").require().path).glob(
        "segment=*"
    )
    assert {path.name for path in partition_dirs} == {
        "segment=saude-e-bem-estar",
        "segment=unlabelled",
    }


def test_rerun_refetches_failed_scans_and_applies_new_arguments(
    spark, tmp_path, output
):
    table = NoticeTable(spark, f"{output}/notices")
    model = CountingModel(tmp_path)
    ok_page = page(body(sent("A")))
    retried_page = page(
        body(sent("B", HEALTH, dataEncerramentoProposta="2026-04-30")), scan_id=2
    )

    def run_pipeline(second_page, alert_days):
        transport = RecordedTransport(pages(spark, ok_page, second_page))
        report = run_daily(
            transport, table, model.labeller, output, as_of=NOW, alert_days=alert_days
        )
        counts = collect_sorted_rows(
            report.summary, "processed_records_count", "total_alertas", "categorizados"
        )
        return report.load.failed_scans.count(), *counts[0]

    assert run_pipeline(retried_page | {"http_status": 502}, 7) == (1, 1, 0, 0)
    assert run_pipeline(retried_page, 7) == (0, 2, 0, 1)
    assert run_pipeline(retried_page, 30) == (0, 2, 1, 1)
    assert model.prompts == [HEALTH]
