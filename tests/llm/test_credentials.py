"""All credentials in this file are synthetic test data and grant no access."""

import hashlib
import re
import string
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, inline, transform

from tenderlake.llm import queries
from tenderlake.llm.credentials import scan_secrets
from tenderlake.llm.secret_patterns import RULES, looks_random
from tests.llm.documents import assert_rows, documents, edge_case_rows

BASE_COLUMNS = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]


def fake_secret(rng, length, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=length - 1)) + "7"


def reference_base_row(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda s: s[1],
    )
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def make_fuzz_rows(size):
    rng = Random(0)
    values = [
        fake_secret(rng, length, alphabet)
        for length in (3, 11, 12, 13, 14, 15, 16, 40)
        for alphabet in (
            "0123456789abcdef",
            string.ascii_uppercase,
            string.ascii_letters + "+/.=",
        )
        for _ in range(25)
    ]
    context_tokens = [
        "PassWord=",
        "api_key' : '",
        "APIKEY=",
        "token:",
        "secret",
        "ſecret=",
        "toKen=",
        "AKIA",
    ]
    context_tokens += [" ", " ", " 😀é", "\n", '"']
    texts = (
        "".join(rng.choice(rng.choice([values, context_tokens])) for _ in range(12))
        for _ in range(size)
    )
    long_text = f"{'é' * 300_000} passwd={values[-1]}"
    return [*enumerate(texts), (size, long_text), (size, long_text), *edge_case_rows()]


def test_base_spans_match_regex_reference(spark, sample_tables, tmp_path):
    sample = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    rows = make_fuzz_rows(2000) + [(row["doc_id"], row["text"]) for row in sample]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_scan(spark, str(tmp_path))
    assert_rows(
        result.select(*BASE_COLUMNS),
        [reference_base_row(doc_id, text or "") for doc_id, text in rows],
    )
    assert min(result.agg(*map(F.sum, BASE_COLUMNS[1:4])).first()) > 50


def test_assignment_span_includes_key_but_verdict_uses_value(spark, tmp_path):
    value = "0f1e2d3c4b5a6978"
    rows = [
        (1, f"😀 token = '{value}'"),
        (2, f"PASSWD:{value}"),
        (3, f"x://u:secret={value}@h"),
    ]
    documents(spark, rows, ["ann", "bo", "cy"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        queries.secret_scan(spark, str(tmp_path)).select(
            "doc_id", "spans", "n_example"
        ),
        [
            (1, "assign:2:27,hex:11:27", 2),
            (2, "assign:0:23,hex:7:23", 2),
            (3, "assign:6:29,url_password:6:29,hex:13:29", 2),
        ],
    )


def test_owner_counts_and_spans_match_reference(spark):
    rng, rows = Random(1), make_fuzz_rows(1500)
    owners = [rng.choice(["ann", "ann", "bo", "cy", None]) for _ in rows]
    occurrences, candidates = defaultdict(set), []
    for (doc_id, text), owner in zip(rows, owners):
        matches = [(span, rule) for rule in RULES for span in rule.spans(text or "")]
        candidates.append(sorted(matches, key=lambda match: match[0][0]))
        for (start, end), _ in matches:
            occurrences[text[start:end]].add((owner, doc_id))

    def summarize_value(value):
        owner_count = len({owner for owner, _ in occurrences[value]})
        verdict = (
            {1: "live", 2: "shared"}.get(owner_count)
            if looks_random(value)
            else "unlikely"
        )
        return (
            owner_count,
            len(occurrences[value]),
            "example" if owner_count >= 3 else verdict,
        )

    expected = []
    for (doc_id, text), matches in zip(rows, candidates):
        classified = [
            (rule, *span, *summarize_value(text[slice(*span)]))
            for span, rule in matches
        ]
        reported = [
            match
            for match in classified
            if match[0].certain or match[-1] in ("live", "shared")
        ]
        expected.append(
            (
                doc_id,
                [":".join(map(str, [rule.kind, *rest])) for rule, *rest in reported],
            )
        )

    scan = scan_secrets(documents(spark, rows, owners))
    fields = ("kind", "start", "end", "owners", "repositories", "verdict")
    serialized_spans = transform(
        "spans", lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    assert_rows(scan.documents.select("doc_id", serialized_spans), expected)
    assert {row.verdict for row in scan.values.collect()} == {
        "example",
        "live",
        "shared",
        "unlikely",
    }


def test_live_verdict_depends_on_owner_count_not_repository_count(spark):
    rng = Random(2)
    live_key = fake_secret(rng, 40)
    example_key = fake_secret(rng, 40)
    rows = [(n, f"use {live_key if n < 50 else example_key} here") for n in range(900)]
    scan = scan_secrets(
        documents(spark, rows, ["ann"] * 50 + [f"o{n}" for n in range(850)])
    )
    assert_rows(
        scan.values.select(
            "fingerprint", "owners", "repositories", "first_owner", "verdict"
        ),
        [
            (hashlib.sha256(live_key.encode()).hexdigest(), 1, 50, "ann", "live"),
            (
                hashlib.sha256(example_key.encode()).hexdigest(),
                850,
                850,
                "o0",
                "example",
            ),
        ],
    )
    assert_rows(
        scan.documents.select("doc_id", "spans.kind"),
        [(n, ["opaque"] if n < 50 else []) for n in range(900)],
    )
    assert live_key not in str(scan.documents.collect() + scan.values.collect())


def test_detects_additional_secret_kinds_with_value_offsets(spark):
    rng = Random(3)
    key_body = f"{fake_secret(rng, 20)}\n{fake_secret(rng, 8)}=="
    cases = {
        "issued": ("git clone ", f"ghp_{fake_secret(rng, 24)}", " now"),
        "jwt": ("jwt ", ".".join(f"eyJ{fake_secret(rng, 16)}" for _ in range(3)), ""),
        "private_key": ("-----BEGIN EC PRIVATE KEY-----\n", key_body, "\n-----END"),
        "url_password": ("db://admin:", fake_secret(rng, 14), "@host.example/db"),
        "bearer": ("Authorization: Bearer ", fake_secret(rng, 20), "\n"),
        "opaque": ("😀 ", fake_secret(rng, 43) + "=", "."),
    }
    rows = [(n, "".join(parts)) for n, parts in enumerate(cases.values())]
    rows += [
        (-1, "db://admin:changeme1@host.example"),
        (-2, "a_very_long_name_of_some_function_"),
    ]
    spans = scan_secrets(documents(spark, rows)).documents.select(inline("spans"))
    assert_rows(
        spans.select("kind", "start", "end", "verdict"),
        [
            (kind, len(prefix), len(prefix + value), "live")
            for kind, (prefix, value, _) in cases.items()
        ],
    )


@pytest.mark.parametrize(
    "piece", ["eyJ-", "://a:", "token ", "-----BEGIN ", "AKIA ", "Bearer  "]
)
def test_rules_do_not_hang_on_repeated_partial_matches(piece):
    for rule in RULES:
        assert len(list(rule.spans(piece * 200_000))) <= 1


def test_empty_input_returns_empty_results(spark):
    scan = scan_secrets(documents(spark, []))
    assert scan.documents.collect() == scan.values.collect() == []
