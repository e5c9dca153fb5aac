"""Tests for column expressions on hand-picked and generated strings. The malformed inputs are synthetic."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import files, pages
from wagelens.frames import create_literal_df
from wagelens.functions import links, numbers, periods, salaries, titles
from wagelens.sources.sheets import with_csv_sheet

HYPOTHESIS_SETTINGS = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def text_batch_strategy(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=14).map("".join),
        min_size=60,
        max_size=60,
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(configure, request):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_salary_returns_first_amount_if_in_valid_range(spark, either_ansi_mode):
    cases = {
        "35 000 Kč": 35_000,
        "35\xa0000 Kč": 35_000,
        "35\N{NARROW NO-BREAK SPACE}000 Kč": None,
        "30 000 – 45 000 Kč": 30_000,
        "35.000 Kč": None,
        "2 směny, 40 000 Kč": None,
        "B2B 60 000 Kč": 60_000,
        "40000\nKč": 40_000,
        "40\n000 Kč": None,
        "15000 czk": 15_000,
        "200 000 Kč": 200_000,
        "200 001 Kč": None,
        "0" * 30 + "35000 Kč": 35_000,
        "9" * 30 + " Kč": None,
        "": None,
        None: None,
    }
    assert_cases(spark, salaries.parse_salary, cases)


def test_mentions_currency_requires_two_digits_before_currency(spark):
    cases = {
        "10 KČ": True,
        "10\xa0czk": True,
        "10Kč": True,
        "5 Kč": False,
        "45 000,- Kč": False,
        "٤٥ Kč": False,
    }
    assert_cases(spark, salaries.mentions_currency, cases)


def test_range_end_must_directly_follow_first_amount(spark):
    cases = {
        "30 000 – 45 000 Kč": 45_000,
        "30000-45000": 45_000,
        "30 000 Kč - 45 000": None,
        "20 000, 30 000-45 000": None,
    }
    assert_cases(spark, salaries.parse_range_end, cases)


@HYPOTHESIS_SETTINGS
@given(
    text_batch_strategy(
        "0", "000", "15", "4", " ", "\xa0", "\n", "\N{THIN SPACE}", "-", ".", "x", "Kč"
    )
)
def test_parse_salary_matches_python_reference(spark, texts):
    matches = [pages.AMOUNT_PATTERN.search(text) for text in texts]
    expected = [match and pages.parse_amount(match.group())[1] for match in matches]
    assert evaluate(spark, salaries.parse_salary, texts) == expected


@HYPOTHESIS_SETTINGS
@given(
    text_batch_strategy(
        "1", "07", "e", "E", "-", "+", ".", " ", "\n", "d", "999", "NaN"
    ).map(lambda ts: [t[:5] for t in ts])
)
def test_number_parsing_matches_python_reference(spark, texts):
    assert evaluate(spark, numbers.parse_number, texts) == list(
        map(files.number, texts)
    )
    assert evaluate(spark, numbers.parse_integer, texts) == list(
        map(files.integer, texts)
    )


@HYPOTHESIS_SETTINGS
@given(
    text_batch_strategy(
        "a", "NA", " ", ",", ",", '"', '""', "\n", "\r\n", "\r", "\N{BYTE ORDER MARK}"
    )
)
def test_csv_parsing_matches_standard_library(spark, texts):
    texts = [*texts, *[f"a,b,c\n{text}" for text in texts]]
    sheets_df = with_csv_sheet(
        create_literal_df(spark, [(text,) for text in texts], "text string"),
        F.col("text"),
    )
    for sheet in sheets_df.collect():
        expected = files.parse_csv_records(sheet.text)
        if sheet.rows is None or sheet.header is None:
            assert expected == sheet.rows, sheet.text
        else:
            padded = [
                row.cells + [None] * (len(sheet.header) - len(row.cells))
                for row in sheet.rows
            ]
            assert [sheet.header, *padded] == expected, sheet.text


def test_csv_parsing_handles_long_fields_and_bare_cr_line_endings(spark):
    text = 'a,b\n"' + 'say ""hi"",\n' * 50_000 + '",x\ry\n'
    sheet = with_csv_sheet(
        create_literal_df(spark, [(text,)], "text string"), F.col("text")
    ).first()
    assert [row.cells for row in sheet.rows] == [['say "hi",\n' * 50_000, "x"], ["y"]]


def test_rounding_modes(spark, either_ansi_mode):
    assert_cases(
        spark,
        numbers.round_to_int,
        {2.5: 2, 3.5: 4, -2.5: -2, 2.7: 3, None: None},
        "double",
    )
    assert_cases(
        spark, numbers.truncate_to_int, {2.7: 2, -2.7: -2, 1e300: None}, "double"
    )
    amounts = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        99_999_999.995: None,
        math.inf: None,
        math.nan: None,
    }
    assert_cases(spark, numbers.to_money, amounts, "double")
    assert_cases(
        spark,
        lambda total: numbers.percentage(F.lit(1), total),
        {16: 6.3, 3: 33.3, 2_000: 0.1, 0: None},
        "bigint",
    )
    means = {
        1: Decimal("0.01"),
        -1: Decimal("-0.01"),
        201: Decimal("1.01"),
        2**62: None,
        None: None,
    }
    assert_cases(
        spark,
        lambda total: numbers.exact_mean_money(total, F.lit(200)),
        means,
        "bigint",
    )


def test_parse_time_rejects_invalid_or_incomplete_timestamps(spark, either_ansi_mode):
    invalid = [
        "2025-02-29 00:00:00",
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    cases = {
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, periods.parse_time, cases)


def test_detects_csv_format_from_url_path(spark):
    cases = {
        "/a.CSV": True,
        "/a b.csv?v=1": True,
        "/a.csv#top": True,
        "/a.csv.html": False,
        "/get?f=a.csv": False,
    }
    assert_cases(spark, links.is_csv_address, cases)


def test_title_normalization_and_tokenization(spark):
    assert_cases(
        spark,
        titles.plain_form,
        {" Řidič\xa0\nKAMIONU ": "ridic kamionu", "": "", None: None},
    )
    assert_cases(
        spark, titles.plain_words, {"Řidič (m/ž), řidič #123 – Brno": ["ridic", "brno"]}
    )
