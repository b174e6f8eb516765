"""Tests for dump imports. All dumps, including their malformed lines, are synthetic."""

import json
import math
from pathlib import Path

import pytest

from tenderlake.plans.drill import run_with_injected_crashes
from tenderlake.plans.ingest import merge_records
from tenderlake.plans.takeover import import_dump
from tenderlake.schema import KEY
from tenderlake.sources.dumps import DumpMap
from tenderlake.sources.tables import NoticeTable
from tests.building import (
    FOOD,
    contents,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    count_rows_read,
)

LEGACY_ID = {"legacy_id": {"source": "_id", "kind": "text"}}


@pytest.fixture
def table(spark, tmp_path):
    return NoticeTable(spark, str(tmp_path / "notices"))


@pytest.fixture
def dump(tmp_path):
    def write_dump(*lines):
        encoded_lines = (
            line if isinstance(line, bytes) else json.dumps(line).encode()
            for line in lines
        )
        (tmp_path / "dump.json").write_bytes(b"\n".join(encoded_lines))
        return str(tmp_path / "dump.json")

    return write_dump


def make_document(number, key, **fields):
    return {"_id": {"$oid": f"{number:024x}"}, KEY: key, **fields}


def test_unwraps_extended_json_and_preserves_values(dump, table, output):
    cases_by_column = {
        "ano_compra": [
            (7, 7),
            ({"$numberInt": "-7"}, -7),
            ({"$numberLong": str(2**63 - 1)}, 2**63 - 1),
            ({"$numberDouble": "2026.0"}, 2026),
            (None, None),
        ],
        "valor_total_estimado": [
            (0.1 + 0.2, 0.30000000000000004),
            (-0.0, -0.0),
            ({"$numberDouble": "1.0E-300"}, 1e-300),
            ({"$numberDouble": "-Infinity"}, -math.inf),
            ({"$numberDecimal": "1234.50"}, 1234.5),
            ({"$numberInt": "3"}, 3.0),
        ],
        "objeto_compra": [
            (" pão\n😀 ", " pão\n😀 "),
            ("", ""),
            (None, None),
            ("null", "null"),
            ('{"$oid":"a text"}', '{"$oid":"a text"}'),
            (["a", 1], '["a",1]'),
        ],
        "data_inclusao": [
            ("31/12/2025", "31/12/2025"),
            ({"$date": "2026-04-06T12:00:00Z"}, "2026-04-06T12:00:00Z"),
            ({"$date": {"$numberLong": "1775476800250"}}, "2026-04-06T12:00:00.25Z"),
        ],
        "srp": [(False, False), (True, True)],
    }
    cases = [
        (column, *case)
        for column in cases_by_column
        for case in cases_by_column[column]
    ]
    flat_docs = [
        make_document(n, f"{n:02d}", **{column: raw})
        for n, (column, raw, _) in enumerate(cases)
    ]
    nested_doc = make_document(
        99, "99", amparo_legal={"codigo": {"$numberInt": "4"}}, unidade_orgao=None
    )
    import_dump(dump(*flat_docs, nested_doc), table, output)
    *flat_rows, nested_row = table.read().orderBy(KEY).collect()
    assert [repr(row[column]) for row, (column, _, _) in zip(flat_rows, cases)] == [
        repr(expected) for _, _, expected in cases
    ]
    assert (nested_row.amparo_legal.codigo, nested_row.unidade_orgao.uf_sigla) == (
        4,
        None,
    )


def test_quarantines_unreadable_lines_and_older_duplicates_unchanged(
    dump, table, output
):
    malformed_lines = [
        b'{"numero_controle": "cut',
        b"[]",
        b"null",
        b"{} {}",
        b"{},{}",
        b'{"a": "\xff"}',
    ]
    malformed_lines += [b'{"orgao_entidade": "no object"}', b"{'numero_controle': 'X'}"]
    type_mismatch_lines = [
        b'{"ano_compra": "n/d"}',
        b'{"srp": 1}',
        b'{"ano_compra": {"$numberDouble": "1.5"}}',
    ]
    documents = [
        make_document(16, "A", objeto_compra="newest"),
        make_document(9, "A", objeto_compra="older", segmento_mei=FOOD),
        make_document(1, None),
        make_document(2, None, segmento_mei=FOOD),
    ]
    result = import_dump(
        dump(*malformed_lines, b"", b" ", *type_mismatch_lines, *documents),
        table,
        output,
    )

    assert contents(table.read()) == [(None, None, FOOD), ("A", "newest", None)]
    assert contents(result.set_aside) == [(None, None, None), ("A", "older", FOOD)]
    errors_by_line = {bytes(line): error for line, error in result.unreadable.collect()}
    assert errors_by_line == dict.fromkeys(malformed_lines, "not a JSON document") | {
        line: f"unfit value in {next(iter(json.loads(line)))}"
        for line in type_mismatch_lines
    }
    *counts, empty_paths = result.summary.first()
    assert counts == [15, 11, 2, 2, 2] and len(empty_paths) == 39


def test_clean_dump_counts_require_no_extra_scan(spark, dump, table, output):
    path = dump(
        *(make_document(n, str(n) if n else None, objeto_compra="") for n in range(500))
    )
    # Decoding scans the data once, and the repair step scans it twice.
    assert count_rows_read(spark, lambda: import_dump(path, table, output)) < 4 * 500
    result = import_dump(path, table, output)
    *counts, empty_paths = result.summary.first()
    assert counts == [500, 0, 0, 500, 1] and len(empty_paths) == 39
    assert (
        result.unreadable.columns == ["line", "problem"] and result.unreadable.isEmpty()
    )


@pytest.mark.parametrize("lines", [(), (b"", b" ")])
def test_empty_dump_creates_empty_table(dump, table, output, lines):
    *counts, empty_paths = import_dump(dump(*lines), table, output).summary.first()
    assert counts == [0] * 5 and len(empty_paths) == 41
    assert table.read().isEmpty() and len(table.runs()) == 1


def test_rerun_preserves_later_merges_unless_mapping_or_dump_changes(
    spark, dump, table, output
):
    path = dump(
        make_document(10, "wrong", chave="A", ficha={"$numberInt": "5"}, ramo=FOOD)
    )
    changes = {KEY: "chave", "segmento_mei": "ramo"}
    initial_mapping = DumpMap.with_changes(changes | LEGACY_ID)
    assert (
        len(
            run_with_injected_crashes(
                lambda target: import_dump(path, target, output, initial_mapping), table
            )
        )
        == 1
    )
    merge_records(
        make_raw_df(spark, make_record("A", "loaded"), make_record("B")), table
    )

    assert import_dump(path, table, output, initial_mapping).summary.first().kept == 1
    assert contents(table.read()) == [("A", "loaded", FOOD), ("B", None, None)]
    assert collect_sorted_rows(table.read(), KEY, "legacy_id") == [
        ("A", f"{10:024x}"),
        ("B", None),
    ]

    integer_legacy_id = {"legacy_id": {"source": "ficha", "kind": "integer"}}
    import_dump(
        path,
        table,
        output,
        DumpMap.with_changes(changes | integer_legacy_id, newest_by="legacy_id"),
    )
    assert collect_sorted_rows(table.read(), KEY, "objeto_compra", "legacy_id") == [
        ("A", None, 5)
    ]
    import_dump(dump(make_document(1, "C")), table, output)
    import_dump(dump(make_document(1, "C"), make_document(2, "D")), table, output)
    assert collect_sorted_rows(table.read(), KEY) == [("C",), ("D",)]
    assert "legacy_id" not in table.read().columns


def test_missing_or_fully_unreadable_dump_leaves_table_unchanged(
    dump, table, tmp_path, output
):
    with pytest.raises(FileNotFoundError):
        import_dump(str(tmp_path / "nowhere"), table, output)
    assert not Path(output).exists()
    with pytest.raises(ValueError, match="no readable line"):
        import_dump(dump(b"key,text", b"A,bread"), table, output)
    assert table.runs() == []


@pytest.mark.parametrize(
    "changes, newest_by",
    [
        ({"unknown": "field"}, None),
        ({"segmento_mei": ""}, None),
        ({"codes": {"source": "funds[].code", "kind": "integer"}}, None),
        ({"processo": "unidade_orgao"}, None),
        ({}, "ficha"),
    ],
)
def test_rejects_invalid_mappings(changes, newest_by):
    with pytest.raises(ValueError):
        DumpMap.with_changes(changes, newest_by)
