import json

import pytest

from tenderlake.operators.normalize import flatten, normalize, project
from tenderlake.operators.pages import validate_pages, page_records
from tenderlake.operators.scans import (
    PAGES_PER_BLOCK,
    delivered_records,
    scan_outcomes,
    walk_scans,
)
from tenderlake.schema import FIELDS, NOTICE_COLUMNS
from tests.building import (
    body,
    page,
    pages,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    sent,
)

A, B, C = sent("A"), sent("B"), sent("C")

# The malformed response bodies in this file are synthetic test data.
BAD_BODIES = [
    " ",
    "null",
    "[{}]",
    "<html></html>",
    "{'data': []}",
    '{"data": [1',
    '{"data": []',
    '{"data": []}}',
    '{"data": []} x',
    '{"data": [NaN]}',
    '{"data": {}}',
    '{"data": ""}',
    '{"paginasRestantes": null}',
    '{"paginasRestantes": "0"}',
    '{"paginasRestantes": 0.0}',
    '{"paginasRestantes": false}',
    '{"paginasRestantes": 1e30}',
    '{"data":[{"numeroControle":"A"}]},"paginasRestantes":3',
    '{"data": []},{"data": []}',
    '{"data": []}],"other":[{}',
]

# Each case holds the input pages and the expected (used_attempt, pages_read, records, failure).
SCANS = {
    "empty page on the way": (
        [page(body(A, left=2)), page(body(left=1), 2), page(body(B, C), 3)],
        (1, 3, 3, None),
    ),
    "no content": ([page("", http_status=204)], (1, 1, 0, None)),
    "null body": ([page(None)], (1, 1, 0, None)),
    "null data and no counter": ([page('{"data": null}')], (1, 1, 0, None)),
    "pages after the last": (
        [page(body(A)), page("x", 2), page(body(B), 3)],
        (1, 1, 1, None),
    ),
    "page before the first": ([page(body(A), 0), page(body(B, C))], (1, 1, 2, None)),
    "needless retry": ([page(body(A)), page(body(B, C), attempt=2)], (1, 1, 1, None)),
    "retry after a time-out": (
        [
            page(body(A, left=1)),
            page(body(B), 2, http_status=None),
            page(body(C), attempt=2),
        ],
        (2, 1, 1, None),
    ),
    "counter beyond 64 bits": (
        [page(body(A, left=10**19)), page(body(left=10**50), 2), page(body(B), 3)],
        (1, 3, 2, None),
    ),
    "gap": ([page(body(A, left=2)), page(body(B), 3)], (None, 0, 0, "missing_page")),
    "gap beside a repeated page": (
        [page(body(A, left=2)), page(body(A, left=2)), page(body(B), 3)],
        (None, 0, 0, "missing_page"),
    ),
    "no last page": ([page(body(A, left=1))], (None, 0, 0, "missing_page")),
    "halves of two attempts": (
        [page(body(A, left=1)), page(body(B), 2, attempt=2)],
        (None, 0, 0, "missing_page"),
    ),
    "error with a fine body": (
        [page(body(A), http_status=500)],
        (None, 0, 0, "http_error"),
    ),
    "fails in two ways": (
        [page("x"), page(None, http_status=None, attempt=2)],
        (None, 0, 0, "timeout"),
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    responses = [
        {**response, "scan_id": scan_id}
        for scan_id, (scan_pages, _) in enumerate(SCANS.values())
        for response in scan_pages
    ]
    scans_df = scan_outcomes(walk_scans(pages(spark, *responses)))
    rows = collect_sorted_rows(
        scans_df, "scan_id", "used_attempt", "pages_read", "records", "failure"
    )
    return {name: row[1:] for name, row in zip(SCANS, rows, strict=True)}


@pytest.mark.parametrize("name", SCANS)
def test_scan_outcome_matches_expected(outcomes, name):
    assert outcomes[name] == SCANS[name][1]


def test_malformed_envelopes_fail_validation(spark):
    validated_df = validate_pages(pages(spark, *map(page, BAD_BODIES)))
    problems = [
        problem
        for _, problem in collect_sorted_rows(validated_df, "page_id", "problem")
    ]
    assert dict(zip(BAD_BODIES, problems)) == dict.fromkeys(BAD_BODIES, "bad_body")


def test_scan_is_validated_and_numbered_across_blocks(spark):
    last_page = 2 * PAGES_PER_BLOCK + 10
    complete_scan = [
        page(body(*[sent(f"{n:04d}")] * (n % 3), left=int(n != last_page)), n)
        for n in reversed(range(1, last_page + PAGES_PER_BLOCK))
    ]
    incomplete_scan = [
        {**response, "scan_id": 2}
        for response in complete_scan
        if response["pagina"] != PAGES_PER_BLOCK
    ]
    records_df = delivered_records(pages(spark, *complete_scan, *incomplete_scan))
    expected_keys = [f"{n:04d}" for n in range(1, last_page + 1) for _ in range(n % 3)]
    assert collect_sorted_rows(records_df, "scan_position", "numerocontrole") == list(
        enumerate(expected_keys, 1)
    )


def test_malformed_elements_keep_position_without_affecting_valid_records(spark):
    invalid_struct_record = sent(
        "B", orgaoEntidade="none", unidadeOrgao={"ufSigla": "XA"}
    )
    elements = [
        5,
        A,
        None,
        [A],
        invalid_struct_record,
        {"NumeroControle": "wrong case"},
        json.dumps(A),
    ]
    records_df = page_records(pages(spark, page(body(*elements))))
    assert collect_sorted_rows(
        records_df, "page_position", "numerocontrole", "unidadeorgao.ufsigla"
    ) == [
        (1, None, None),
        (2, "A", None),
        (3, None, None),
        (4, None, None),
        (5, "B", "XA"),
        (6, None, None),
        (7, None, None),
    ]


def test_quoted_and_unquoted_json_values_cast_identically(spark):
    unquoted = sent(
        "A", anoCompra=2026, valorTotalEstimado=12345678.9, srp=True, processo=0
    )
    quoted = sent(
        "A",
        anoCompra=" 2026",
        valorTotalEstimado="12345678.9",
        srp="TRUE",
        processo="0",
    )
    notices_df = normalize(page_records(pages(spark, page(body(unquoted, quoted)))))
    assert collect_sorted_rows(
        notices_df, "ano_compra", "valor_total_estimado", "srp", "processo"
    ) == 2 * [(2026, 12345678.9, True, "0")]


def test_empty_record_has_null_fields_and_non_null_structs(spark):
    notices_df = normalize(make_raw_df(spark, make_record(None))).select(
        *NOTICE_COLUMNS
    )
    nested_row = notices_df.first()
    assert None not in (
        nested_row.orgao_entidade,
        nested_row.unidade_orgao,
        nested_row.amparo_legal,
    )
    assert flatten(notices_df).first().asDict() == {
        field.flat_name: None for field in FIELDS
    }
    assert len(FIELDS) == 41


def test_normalize_preserves_raw_date_strings(spark):
    notices_df = normalize(
        make_raw_df(spark, make_record(" A ", datapublicacao=" x ", datainclusao=""))
    )
    assert collect_sorted_rows(
        notices_df, "numero_controle", "data_publicacao", "data_inclusao"
    ) == [("A", " x ", "")]


def test_projection_preserves_nested_structs(spark):
    notices_df = normalize(
        make_raw_df(
            spark, make_record("A", unidadeorgao={"ufsigla": "XA", "ufnome": "Xa"})
        )
    )
    assert project(
        notices_df, "numero_controle", "unidade_orgao.uf_sigla"
    ).first().asDict(True) == {
        "numero_controle": "A",
        "unidade_orgao": {"uf_sigla": "XA"},
    }
