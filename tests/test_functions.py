"""Tests for column expressions on edge cases that a naive Spark implementation gets wrong."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions import arithmetic, text, timestamps
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from tests.rows import DAY, HOUR, MICROSECOND, at, make_df, collect_tuples


def evaluate_column_function(spark, data_type, values, column_fn):
    df = make_df(
        spark, schemas.make_schema(value=data_type), [(value,) for value in values]
    )
    return dict(collect_tuples(df.withColumn("result", column_fn(F.col("value")))))


def test_elapsed_days_round_down(spark):
    expected = {
        DEFAULT_AS_OF: 0,
        DEFAULT_AS_OF - MICROSECOND: -1,
        DEFAULT_AS_OF - DAY: -1,
        DEFAULT_AS_OF + 30 * DAY + 12 * HOUR: 30,
        DEFAULT_AS_OF + 2_000_000 * DAY - MICROSECOND: 1_999_999,
        None: None,
    }

    def count_days_until(end):
        return timestamps.elapsed_days(timestamps.timestamp_column(DEFAULT_AS_OF), end)

    assert (
        evaluate_column_function(spark, schemas.TIMESTAMP, expected, count_days_until)
        == expected
    )


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        at("2026-01-01"): date(2026, 1, 1),
        at("2026-01-01") - MICROSECOND: date(2025, 12, 31),
        at("1970-01-01") - MICROSECOND: date(1969, 12, 31),
    }
    assert (
        evaluate_column_function(
            spark, schemas.TIMESTAMP, expected, timestamps.utc_date
        )
        == expected
    )


def test_format_iso_timestamp_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        timestamps.format_iso_timestamp(datetime(2026, 3, 1))


def test_parse_timestamp_accepts_iso_and_returns_null_otherwise(spark):
    valid_cases = {
        "2024-02-29": at("2024-02-29"),
        "  2026-03-08 02:30:00 ": at("2026-03-08 02:30:00"),
        "2026-03-01T12:00:00.5Z": at("2026-03-01 12:00:00.500"),
        "2026-03-01 06:59:59.999999+07:00": at("2026-03-01") - MICROSECOND,
        "2026-03-01T00:00:00-03:30": at("2026-03-01 03:30:00"),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "now",
            "2026",
            "2026-03",
            "2026-3-1",
            "31/12/2026",
            "0000-00-00",
            "0000-01-01",
        ),
        *(
            "2026-02-30",
            "2026-03-01Z",
            "2026-03-01 12:00",
            "2026-03-01\n",
            "\t2026-03-01",
        ),
        *("2026-03-01 24:00:00", "2026-03-01 12:00:60", "2026-03-01 12:00:00.1234567"),
        *(
            "2026-03-01 12:00:00+07",
            "2026-03-01 12:00:00+25:00",
            "2026-03-01 12:00:00 UTC",
        ),
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        evaluate_column_function(
            spark, schemas.STRING, expected, timestamps.parse_timestamp
        )
        == expected
    )


def test_percent_rounds_half_to_even(spark):
    expected = {16: 6.2, 2000: 0.0, 400: 0.2, 3: 33.3, 0: 0.0}

    def compute_percent(denominator):
        return arithmetic.percent(F.lit(1), denominator)

    assert (
        evaluate_column_function(spark, schemas.LONG, expected, compute_percent)
        == expected
    )


def test_escape_markdown_preserves_backslashes_and_whitespace(spark):
    reserved = "_*[]()~`>#+-=|{}.!"
    expected = {
        reserved: "".join(f"\\{character}" for character in reserved),
        " a\\b\n$1 ": " a\\b\n$1 ",
        None: "",
    }
    assert (
        evaluate_column_function(spark, schemas.STRING, expected, text.escape_markdown)
        == expected
    )


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        ("élan", {"SMP ÉLAN": True, "SMP e\u0301lan": False, None: None}),
        ("^sd", {"SD 1": True, " SD 1": False, "x\nSD 1": False}),
        ("a.b", {"a\rb": True, "a\nb": False}),
        ("", {"anything": True, None: True}),
    ],
)
def test_search(spark, search, expected):
    def is_match(name):
        return text.matches_search(name, search)

    assert (
        evaluate_column_function(spark, schemas.STRING, expected, is_match) == expected
    )
