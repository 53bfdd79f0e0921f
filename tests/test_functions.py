"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.rows import make_df, settings, collect_tuples
from tillhouse.functions import csv_text, dates
from tillhouse.functions.forms import (
    DMY,
    ISO,
    SDEC,
    TIMESTAMP,
    UDEC,
    UINT,
    to_comparable_number,
)
from tillhouse.functions.money import AMOUNT_TYPE, ratio
from tillhouse.functions.text import ascii_lower, is_blank, redact
from tillhouse.plans.calendar import build_calendar, summarize_calendar_range

pytestmark = pytest.mark.usefixtures("compiled")

PARSE_CASES = [
    (
        UINT,
        "int",
        {"007": 7, "2147483647": 2147483647},
        ["2147483648", "-1", "1.0", " 1", "1\n", "３"],
    ),
    (
        UDEC,
        "decimal(5,2)",
        {"1.005": Decimal("1.01"), "999.994": Decimal("999.99"), "0": Decimal(0)},
        ["999.995", ".5", "5.", "1e2", "-0.1", "9" * 50],
    ),
    (
        SDEC,
        "decimal(9,6)",
        {"-0.0000005": Decimal("-0.000001")},
        ["1000.5", "+1", "--1"],
    ),
    (
        ISO,
        "date",
        {
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date.min,
            "9999-12-31": date.max,
        },
        ["2023-02-29", "0000-01-01", "2024", "2024-1-1", "2024-01-01 "],
    ),
    (
        DMY,
        "date",
        {"05-03-1990": date(1990, 3, 5)},
        ["31-04-2020", "01-01-0000", "1-2-2020"],
    ),
    (
        TIMESTAMP,
        "timestamp_ntz",
        {
            "2024-01-01T23:30:00+05:30": datetime(2024, 1, 1, 23, 30),
            "2024-01-01 23:59:59.9999999Z": datetime(2024, 1, 1, 23, 59, 59, 999999),
            "2018-11-04 00:30:00-99:99": datetime(2018, 11, 4, 0, 30),
        },
        [
            "2024-01-01",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:00 UTC",
            "2024-01-01 10:00:00\n",
        ],
    ),
]


def evaluate_on_strings(spark, expression, texts) -> list:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in collect_tuples(df, expression(F.col("text")))]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("form", "data_type", "good", "bad"), PARSE_CASES)
def test_parses_only_text_that_matches_format_and_fits_type(
    spark, ansi, form, data_type, good, bad
):
    expected = {**good, **dict.fromkeys([*bad, "", None])}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        values = evaluate_on_strings(
            spark, lambda text: form.read(text, data_type), expected
        )
    assert values == list(expected.values())


def test_numbers_of_any_length_compare_exactly(spark):
    texts = [
        "50",
        "50.000",
        "50." + "0" * 60 + "1",
        "9" * 400,
        "-51",
        "49.9" + "9" * 60,
        "fifty",
    ]
    is_greater = evaluate_on_strings(
        spark, lambda text: to_comparable_number(text) > 50, texts
    )
    assert is_greater == [False, False, True, True, False, False, None]


def test_ratio_rounds_once_half_away_from_zero(spark):
    cases = [
        ("500.00", 100_001),
        ("0.01", 2),
        ("-0.01", 2),
        ("10.00", 3),
        ("1.00", 0),
        ("1.00", -1),
    ]
    df = make_df(
        spark, "sum decimal(22,2), n bigint", [(Decimal(text), n) for text, n in cases]
    )
    actual = [
        value
        for (value,) in collect_tuples(df, ratio(F.col("sum"), F.col("n"), AMOUNT_TYPE))
    ]
    assert actual == [*map(Decimal, ["0.00", "0.01", "-0.01", "3.33"]), None, None]


def test_only_null_and_empty_strings_are_blank(spark):
    assert evaluate_on_strings(spark, is_blank, [None, "", " ", "NA"]) == [
        True,
        True,
        False,
        False,
    ]


def test_only_ascii_letters_are_lowercased(spark):
    assert evaluate_on_strings(spark, ascii_lower, ["ÉCOLE Z"]) == ["École z"]


def test_redacts_only_when_flag_is_true(spark):
    df = make_df(
        spark, "text string, flag boolean", [(None, True), ("a", False), ("b", None)]
    )
    assert collect_tuples(df, redact(F.col("text"), F.col("flag"))) == [
        ("REDACTED",),
        ("a",),
        ("b",),
    ]


def test_csv_records_split_into_unquoted_fields(spark):
    long_value = 'x""' * 50_000
    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '12" pan, "x,y"': ['12" pan', ' "x', 'y"'],
        '"two\nlines",z': ["two\nlines", "z"],
        f'"{long_value}"': [long_value.replace('""', '"')],
    }
    assert all(evaluate_on_strings(spark, csv_text.is_well_formed, expected))
    assert evaluate_on_strings(spark, csv_text.split_fields, expected) == list(
        expected.values()
    )


def test_csv_quotes_must_close_before_delimiter_or_end_of_record(spark):
    assert not any(
        evaluate_on_strings(
            spark, csv_text.is_well_formed, ['a,"b', '"a"b', '"a" ,b', '"""']
        )
    )


def test_calendar_attributes_at_fiscal_year_boundary(spark):
    calendar_df = build_calendar(spark, date(2024, 3, 31), date(2024, 4, 1))
    assert collect_tuples(calendar_df.drop("full_date")) == [
        (20240331, 31, "Sunday   ", 7, True, 3, "March    ", 1, 2024, 2024, "2024-03"),
        (20240401, 1, "Monday   ", 1, False, 4, "April    ", 2, 2024, 2025, "2024-04"),
    ]
    unpadded_df = build_calendar(
        spark, date(2024, 5, 3), date(2024, 5, 3), pad_names=False
    )
    assert collect_tuples(unpadded_df, "day_name", "month_name") == [("Friday", "May")]


def test_default_calendar_has_no_gaps_and_date_keys_round_trip(spark):
    calendar_df = build_calendar(spark)
    assert collect_tuples(summarize_calendar_range(calendar_df)) == [
        (date(1970, 1, 1), date(2035, 12, 31), *[24106] * 3)
    ]
    assert calendar_df.filter(
        dates.date_from_key(F.col("date_key")) != F.col("full_date")
    ).isEmpty()
