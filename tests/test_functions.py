import re
import sys
import unicodedata
from datetime import date, datetime, timedelta, timezone
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, regexp_extract_all

from tenderlake.arguments import Request, format_as_of
from tenderlake.functions import dates, numbers
from tenderlake.functions.display import money
from tenderlake.functions.segments import SEGMENTS, build_prompt, resolve_segment
from tenderlake.functions.text import (
    WHITE_SPACE,
    WHITE_SPACE_CLASS,
    clean_text,
    text_digest,
    words,
)
from tests.building import FOOD, HEALTH

EDGE_CASE_TEXTS = st.lists(
    st.text(WHITE_SPACE + "aZ09!~}\x00\x7f\u200bçÃẞİǖ\u0301\ufe0f😀", max_size=8),
    min_size=40,
    max_size=60,
)


def apply_column_function(spark, function, values, dtype=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), dtype)}))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_cases(spark, function, cases, dtype=pa.string()):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, dtype))) == cases
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_clean_text_matches_python_strip_and_is_idempotent(spark, texts):
    expected = [text.strip() or None for text in texts]
    assert apply_column_function(spark, clean_text, texts) == expected
    assert apply_column_function(spark, clean_text, expected) == expected


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_words_matches_python_nfd_tokenization(spark, texts):
    def tokenize(text):
        decomposed = unicodedata.normalize("NFD", text.lower())
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return re.findall("[a-z0-9]+", unaccented)

    actual = apply_column_function(spark, lambda text: words(text, digits=True), texts)
    assert actual == list(map(tokenize, texts))


def test_whitespace_constant_and_regex_cover_same_29_code_points(spark):
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    )
    [matches] = apply_column_function(
        spark,
        lambda text: regexp_extract_all(text, lit(WHITE_SPACE_CLASS), 0),
        [all_chars],
    )
    assert "".join(matches) == WHITE_SPACE
    assert len(WHITE_SPACE) == 29


def test_digest_ignores_case_and_spacing_but_not_accents(spark):
    texts = [
        "Água e gás",
        "ÁGUA \n e\u00a0GÁS",
        "água\te  gás",
        "agua e gas",
        "águaegás",
    ]
    digests = [
        bytes(digest) for digest in apply_column_function(spark, text_digest, texts)
    ]
    assert len(set(digests[:3])) == 1
    assert len(set(digests)) == 3


def test_to_integer_accepts_only_signed_ascii_digits_within_64_bits(spark):
    invalid = [
        "",
        "+",
        "-",
        "1.",
        "1.0",
        "1L",
        "1e3",
        "12a",
        "1 2",
        "١",
        "\x011",
        str(2**63),
        None,
    ]
    valid = {"\u3000007\n": 7, "+5": 5, "-0": 0, str(-(2**63)): -(2**63)}
    assert_cases(spark, numbers.to_integer, valid | dict.fromkeys(invalid))


def test_to_amount_accepts_only_finite_decimals(spark):
    invalid = [
        "1.234,56",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        ".",
        "1e",
        None,
    ]
    valid = {" 1.5 ": 1.5, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01, "+3": 3.0}
    assert_cases(spark, numbers.to_amount, valid | dict.fromkeys(invalid))


def test_to_flag_accepts_only_true_or_false_ignoring_case(spark):
    valid = {"TRUE": True, "\u00a0false": False}
    assert_cases(
        spark,
        numbers.to_flag,
        valid | dict.fromkeys(["sim", "1", "t", "yes", "truefalse", ""]),
    )


def test_day_of_requires_valid_iso_date_prefix(spark):
    invalid = [
        "2026-02-30",
        "2026-4-6",
        " 2026-04-06",
        "06/04/2026",
        "0000-01-01",
        "2026",
        "",
        None,
    ]
    valid = {"2024-02-29 whatever": date(2024, 2, 29), "2026-04-061": date(2026, 4, 6)}
    assert_cases(spark, dates.day_of, valid | dict.fromkeys(invalid))


def test_instant_of_converts_to_utc_and_returns_null_for_invalid_input(spark):
    invalid = [
        "2026-04-06T24:00:00",
        "2026-04-06T10:00:60",
        "2026-04-06T10:00",
        "2026-04-06Z",
        "2026-04-06T10:00:00+18:01",
        "2026-04-06T10:00:00.1234567",
        "2026-04-06T10:00:00\n",
        "2026-02-30",
    ]
    valid = {
        "2026-04-06": datetime(2026, 4, 6),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-04-06T10:00:00.5Z": datetime(2026, 4, 6, 10, 0, 0, 500000),
        "2026-04-06T23:00:00-03:00": datetime(2026, 4, 7, 2),
        "2026-04-06T10:00:00-00:30": datetime(2026, 4, 6, 10, 30),
        "2026-04-06T18:00:00+18:00": datetime(2026, 4, 6),
    }
    assert_cases(spark, dates.instant_of, valid | dict.fromkeys(invalid))


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    def add_one_week(text):
        return dates.format_timestamp_seconds(
            dates.add_days(text.cast("timestamp_ntz"), 7)
        )

    assert_cases(
        spark, add_one_week, {"2026-03-01 02:30:00.999999": "2026-03-08T02:30:00"}
    )


def test_money_rounding_matches_python_float_formatting(spark):
    rng = Random(0)
    amounts = [rng.randint(-(10**13), 10**13) / 1000 for _ in range(2000)]
    amounts += [2.675, 0.125, 0.375, 0.005, 0.015, -0.001, 999.995]
    cases = {amount: f"{amount:,.2f}" for amount in amounts} | {
        None: "0.00",
        -0.0: "0.00",
    }
    assert_cases(spark, money, cases, pa.float64())


def test_resolve_segment_uses_match_priority_not_position_in_reply(spark):
    cases = {
        "**SAÚDE E BEM-ESTAR**\n": HEALTH,
        "Comércio em Geral ou Alimentação e Bebidas": FOOD,
        "Saude e Bem-estar": "Outros",
        unicodedata.normalize("NFD", HEALTH): "Outros",
        "Transporte": "Outros",
        "": "Outros",
        None: None,
    }
    assert_cases(spark, lambda reply: resolve_segment(reply, SEGMENTS), cases)


def test_build_prompt_inserts_text_verbatim(spark):
    text = "{segments} {text} %s \\1\n" + "x" * 30_000
    template = "{segments}\n<{text}>"
    assert_cases(
        spark,
        lambda t: build_prompt(t, template, ["A", "B"]),
        {text: f"- A\n- B\n<{text}>"},
    )
    with pytest.raises(ValueError, match="exactly once"):
        build_prompt(lit("x"), "no place for it", SEGMENTS)


def test_start_and_end_dates_default_independently():
    as_of = datetime(2024, 3, 1, 7)
    assert Request.daily(as_of) == Request("20240229", "20240301", 1)
    assert Request.daily(as_of, start="20240201").period == "20240201 → 20240301"
    assert Request.daily(as_of, end="20240229").period == "20240229 → 20240229"


def test_timezone_aware_as_of_is_converted_to_utc():
    as_of = datetime(2026, 4, 5, 22, 0, 0, 5, timezone(timedelta(hours=-3)))
    assert format_as_of(as_of) == "2026-04-06T01:00:00"
    assert Request.daily(as_of).end == "20260406"


@pytest.mark.parametrize(
    "arguments",
    [
        ("2026-03-18",),
        ("20260230",),
        ("",),
        ("20260330", "20260327"),
        ("20260301", "20260302", 0),
    ],
)
def test_malformed_requests_are_rejected(arguments):
    with pytest.raises(ValueError):
        Request(*arguments)
