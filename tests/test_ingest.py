from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tenderlake.arguments import Request
from tenderlake.fieldmap import FieldMap
from tenderlake.plans.drill import run_with_injected_crashes
from tenderlake.plans.ingest import backfill, ingest, merge_records, restore
from tenderlake.sources.tables import DuplicateKeyError, NoticeTable
from tenderlake.sources.transports import RecordedTransport
from tests.building import (
    FOOD,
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


@pytest.fixture
def table(spark, tmp_path):
    seed_df = stored(
        spark, notice("A", "old", FOOD, valor_total_estimado=5.0), notice("Z", "other")
    )
    return NoticeTable(spark, str(tmp_path / "notices"), seed_df)


def test_ingest_applies_merge_rules_and_is_idempotent(spark, table, output, caplog):
    newer, older = (sent("A", text, dataAtualizacao=text) for text in ("2026", "2025"))
    responses_df = pages(
        spark,
        page(
            body(newer, sent(None, "first"), older, sent(" ", "second"), sent("a")),
            run_id=2,
        ),
        page(body(sent("A", "later page of an earlier run")), scan_id=2),
        page(body(sent("F", "failed scan"), left=1), scan_id=3),
        page(body(sent("M", "other method")), scan_id=4, modalidade=2),
        page(body(sent("W", "other window")), scan_id=5, data_inicial="20260404"),
    )
    for _ in range(2):
        report = ingest(
            RecordedTransport(responses_df), Request.daily(NOW), table, output
        )
        assert contents(table.read()) == [
            (None, "second", None),
            ("A", "2025", FOOD),
            ("Z", "other", None),
            ("a", None, None),
        ]
    assert table.read().filter("valor_total_estimado IS NOT NULL").isEmpty()
    assert collect_sorted_rows(report.counts()) == [(3, 1, 6, 6, 6)]
    assert collect_sorted_rows(report.failed_scans, "scan_id", "failure") == [
        (3, "missing_page")
    ]
    assert "1 scans failed" in caplog.text


def test_empty_run_leaves_table_unchanged_and_is_not_refetched(spark, table, output):
    original_rows = contents(table.read())
    transport = RecordedTransport(pages(spark, page(body())))
    first_run = ingest(transport, Request(), table, output, "monday")
    rerun = ingest(RecordedTransport(pages=None), Request(), table, output, "monday")
    assert (
        collect_sorted_rows(first_run.counts())
        == collect_sorted_rows(rerun.counts())
        == [(1, 0, 0, 0, 0)]
    )
    assert contents(table.read()) == original_rows


@pytest.mark.parametrize("key", ["A", None])
def test_all_load_types_reject_duplicate_table_keys_before_writing(
    spark, tmp_path, output, key
):
    seed_df = stored(spark, notice(key), notice(key))
    table = NoticeTable(spark, str(tmp_path / "notices"), seed_df)
    responses_df = pages(spark, page(body(sent("B"))))
    raw_df = make_raw_df(spark, make_record("B"))
    for load in (
        lambda: ingest(RecordedTransport(responses_df), Request(), table, output),
        lambda: backfill(responses_df, table, output),
        lambda: merge_records(raw_df, table),
        lambda: restore(seed_df, raw_df, NOW, table),
    ):
        with pytest.raises(DuplicateKeyError):
            load()
    assert not list(tmp_path.iterdir())


def test_ingest_requires_report_output_path(spark, table):
    with pytest.raises(ValueError, match="needs a path"):
        ingest(RecordedTransport(pages(spark)), Request(), table)


def test_merge_matches_sequential_upserts(spark, table):
    rng = Random(0)
    keys = [None, "", " A", "A", "a", "B", "C\n"]
    batch = [
        make_record(rng.choice(keys), rng.choice([None, "x", "y "])) for _ in range(60)
    ]
    expected = {"A": ("old", FOOD), "Z": ("other", None)}
    for record in batch:
        key, text = ((value or "").strip() or None for value in record.values())
        expected[key] = (text, expected.get(key, (None, None))[1])

    raw_df = make_raw_df(spark, *batch)
    merged_df = merge_records(raw_df.union(raw_df).repartition(5), table)
    assert {
        key: (text, label) for key, text, label in contents(table.read())
    } == expected
    assert dict(collect_sorted_rows(merged_df, "numero_controle", "merge_action")) == (
        dict.fromkeys(expected, "inserted") | {"A": "updated", "Z": "untouched"}
    )
    assert dict(
        collect_sorted_rows(
            merge_records(raw_df, table), "numero_controle", "merge_action"
        )
    ) == (dict.fromkeys(expected, "unchanged") | {"Z": "untouched"})


def test_empty_merge_writes_nothing(spark, table):
    assert (
        collect_sorted_rows(merge_records(make_raw_df(spark), table), "merge_action")
        == [("untouched",)] * 2
    )
    assert not Path(table.commits.folder.path).exists()


def test_restore_rolls_back_changes_after_restore_point(spark, table):
    base_df = table.read()
    after_restore_point = NOW + timedelta(microseconds=1)
    raw_df = make_raw_df(
        spark,
        make_record("A", "good"),
        make_record("A", "bad", received_at=after_restore_point),
    )
    merge_records(raw_df, table)
    restore(base_df, raw_df, NOW, table)
    assert contents(table.read()) == [("A", "good", FOOD), ("Z", "other", None)]


def test_backfill_applies_each_run_exactly_once_despite_crashes(spark, table, output):
    responses_df = pages(
        spark,
        page(body(sent("A", "1"), sent("B", "1"), sent("B", "1"), sent(None, "1"))),
        page(None, scan_id=2, run_id=2, http_status=502),
        page(body(sent("B", "5"), sent("C", "5"), sent("", "5")), scan_id=3, run_id=5),
    )
    crashes = run_with_injected_crashes(
        lambda target: backfill(responses_df, target, output, runs_per_commit=2), table
    )
    assert len(crashes) == 2
    assert collect_sorted_rows(backfill(responses_df, table, output)) == [
        (1, 0, 4, 2, 1, 4),
        (2, 1, 0, 0, 0, 4),
        (5, 0, 3, 1, 2, 5),
    ]
    assert contents(table.read()) == [
        (None, "5", None),
        ("A", "1", FOOD),
        ("B", "5", None),
        ("C", "5", None),
        ("Z", "other", None),
    ]


def test_renamed_source_fields_are_reported_until_mapped(
    spark, tmp_path, output, caplog
):
    renamed_records = [
        {"chave": f"K{n}", "publicadoEm": "2026-04-06", "objetoCompra": "x"}
        for n in range(10)
    ]
    transport = RecordedTransport(pages(spark, page(body(*renamed_records))))
    table = NoticeTable(spark, str(tmp_path / "usual"))
    null_key_count, missing_paths = ingest(
        transport, Request(), table, output
    ).gaps.first()
    assert (
        null_key_count == 10
        and "numeroControle" in missing_paths
        and "objetoCompra" not in missing_paths
    )
    assert "10 records had no key" in caplog.text

    field_map = FieldMap.with_changes(
        {"numero_controle": "chave", "data_publicacao": "publicadoEm"}
    )
    table = NoticeTable(spark, str(tmp_path / "mapped"))
    assert (
        ingest(transport, Request(), table, output, field_map=field_map).gaps.first()[0]
        == 0
    )
    assert table.published_on([NOW.date()]).count() == 10


def test_added_fields_evolve_schema_and_persist_across_later_jobs(spark, table, output):
    added_fields = {
        "unidade_orgao.rural": {"source": "unidadeOrgao.rural", "kind": "flag"},
        "codes": {"source": "funds[].code", "kind": "integer"},
    }
    funds = [
        {"code": 2},
        {"code": " 1"},
        {},
        None,
        7,
        {"code": 2},
        {"code": 1.0},
        {"code": "x"},
    ]
    json_string_notice = sent("B", funds='[{"code":1}]')
    notices = sent("A", funds=funds, unidadeOrgao={"rural": "TRUE"}), json_string_notice
    transport = RecordedTransport(pages(spark, page(body(*notices))))
    ingest(
        transport,
        Request(),
        table,
        output,
        field_map=FieldMap.with_changes(added_fields),
    )

    reopened_table = NoticeTable(spark, table.commits.folder.path)
    merge_records(make_raw_df(spark, make_record("C")), reopened_table)
    ingest(
        RecordedTransport(pages(spark, page(body(sent("D"))))),
        Request(),
        reopened_table,
        output,
    )
    assert collect_sorted_rows(
        reopened_table.read(), "numero_controle", "unidade_orgao.rural", "codes"
    ) == [
        ("A", True, "2,1,2"),
        *((key, None, None) for key in "BCDZ"),
    ]
    incompatible_map = FieldMap.with_changes(
        {"codes": {"source": "code", "kind": "integer"}}
    )
    with pytest.raises(ValueError, match="stored as string"):
        ingest(transport, Request(), reopened_table, output, field_map=incompatible_map)


def test_all_load_types_preserve_unmapped_fields(spark, table, output):
    added_fields = {
        "unidade_orgao.rural": {"source": "unidadeOrgao.rural", "kind": "flag"},
        "code": {"source": "code", "kind": "integer"},
    }

    def make_responses(text, code):
        agency_unit = {"rural": code == 5, "ufSigla": text}
        return pages(
            spark, page(body(sent("A", text, code=code, unidadeOrgao=agency_unit)))
        )

    def read_stored_fields():
        columns = (
            "unidade_orgao.uf_sigla",
            "unidade_orgao.rural",
            "code",
            "segmento_mei",
        )
        return collect_sorted_rows(
            table.read().filter("numero_controle = 'A'"), *columns
        )

    extended_map = FieldMap.with_changes(added_fields)
    ingest(
        RecordedTransport(make_responses("1", 5)),
        Request(),
        table,
        output,
        field_map=extended_map,
    )
    ingest(RecordedTransport(make_responses("2", 6)), Request(), table, output)
    assert read_stored_fields() == [("2", True, 5, FOOD)]
    backfill(make_responses("3", 7), table, output)
    assert read_stored_fields() == [("3", True, 5, FOOD)]
    merged_df = merge_records(
        make_raw_df(spark, make_record("A", "3", unidadeorgao={"ufsigla": "3"})), table
    )
    assert collect_sorted_rows(merged_df, "merge_action") == [
        ("unchanged",),
        ("untouched",),
    ]
    assert read_stored_fields() == [("3", True, 5, FOOD)]
    ingest(
        RecordedTransport(make_responses("4", None)),
        Request(),
        table,
        output,
        field_map=extended_map,
    )
    assert read_stored_fields() == [("4", False, None, FOOD)]


def test_json_path_with_explicit_null_is_not_reported_missing(
    spark, table, output, caplog
):
    array_fields = {
        name: {"source": f"funds[].{name}", "kind": "integer"}
        for name in ("code", "share")
    }
    notice_with_nulls = sent(
        "B",
        valorTotalHomologado=None,
        amparoLegal={"nome": None},
        funds=[{"code": None}],
    )
    responses_df = pages(
        spark,
        page(body(7, sent("A", "a", unidadeOrgao={"descricao": None}), left=1)),
        page(body(notice_with_nulls, sent("C", srp=None)), 2),
        page(body(sent("F", processo=None, numeroCompra="1"), left=1), scan_id=2),
    )
    field_map = FieldMap.with_changes(array_fields)
    report = ingest(
        RecordedTransport(responses_df), Request(), table, output, field_map=field_map
    )
    present_paths = {"numeroControle", "objetoCompra", "valorTotalHomologado", "srp"}
    present_paths |= {"amparoLegal.nome", "funds[].code"}
    missing_paths = sorted(
        {field.json_path for field in field_map.fields} - present_paths
    )
    assert report.gaps.first().unseen_paths == missing_paths
    assert f"no record had {', '.join(missing_paths)};" in caplog.text


def test_rerun_reloads_when_field_map_or_source_address_changes(spark, table, output):
    responses_df = pages(spark, page(body(*({"chave": f"K{n}"} for n in range(10)))))
    corrected_map = FieldMap.with_changes({"numero_controle": "chave"})
    commit_and_row_counts = []
    for address, field_map in [
        ("a", FieldMap()),
        ("a", corrected_map),
        ("a", corrected_map),
        ("b", corrected_map),
    ]:
        ingest(
            RecordedTransport(responses_df, address),
            Request(),
            table,
            output,
            "monday",
            field_map,
        )
        commit_and_row_counts.append(
            (
                len(table.runs()),
                table.read().filter("numero_controle LIKE 'K%'").count(),
            )
        )
    assert commit_and_row_counts == [(1, 0), (2, 10), (2, 10), (3, 10)]


def test_ingest_warnings_trigger_no_extra_spark_jobs(
    spark, table, output, caplog, monkeypatch
):
    sc = spark.sparkContext
    original_commit = table.commits.commit

    def commit_and_set_job_group(name):
        original_commit(name)
        sc.setLocalProperty("spark.jobGroup.id", output)

    monkeypatch.setattr(table.commits, "commit", commit_and_set_job_group)
    responses_df = pages(spark, page(body(sent(None), sent(" "))), page("{", scan_id=2))
    try:
        report = ingest(RecordedTransport(responses_df), Request(), table, output)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert "1 scans failed" in caplog.text and "2 records had no key" in caplog.text
    assert (report.failed_scans.count(), report.gaps.first().keyless_records) == (1, 2)
    assert sc.statusTracker().getJobIdsForGroup(output) == []


@pytest.mark.parametrize(
    "changes",
    [
        {"unknown": "field"},
        {"extra": {"source": "x", "kind": "colour"}},
        {"numero_controle": ""},
        {"numero_controle": "keys[].id"},
        {"ano_compra": {"source": "anoCompra", "kind": "text"}},
        {"segmento_mei": {"source": "x", "kind": "text"}},
        {"processo.part": {"source": "x", "kind": "text"}},
        {"processo": "unidadeOrgao"},
    ],
)
def test_invalid_field_maps_are_rejected(changes):
    with pytest.raises(ValueError):
        FieldMap.with_changes(changes)
