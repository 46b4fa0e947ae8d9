"""Tests for column expressions, checked against expected values in plain Python."""

import math
from datetime import date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest

from spokehouse.functions import clock, ratios, riders, rules, values
from tests.samples import to_datetime


def evaluate(spark, column, schema, *rows):
    """Evaluate ``column`` for each row. Single-column rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    column_names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(
        [pa.array(column_values) for column_values in zip(*rows)], column_names
    )
    return [
        value
        for (value,) in spark.createDataFrame(table, schema).select(column).collect()
    ]


def read(spark, parser, expected):
    return dict(
        zip(expected, evaluate(spark, parser("text"), "text STRING", *expected))
    )


def test_timestamp_parsing_requires_exact_format(spark):
    expected = {
        "2024-07-01 08:15:00": to_datetime("2024-07-01 08:15:00"),
        "2024-07-01T08:15:00.123456": to_datetime("2024-07-01 08:15:00.123456"),
        "2026-03-08 02:30:00": to_datetime("2026-03-08 02:30:00"),
    } | dict.fromkeys(
        [
            "5190",
            "2024-07-01",
            "2024-07-01 08:15",
            " 2024-07-01 08:15:00",
            "2024-07-01 08:15:00\n",
            "2024-07-01 08:15:00Z",
            "2024-07-01 08:15:00.1234567",
            "2024-7-1 08:15:00",
            "2023-02-30 08:15:00",
            "2024-07-01 24:00:00",
            "2024-07-01 23:59:60",
            "0000-01-01 00:00:00",
            "2/1/2015 0:01",
            "",
            None,
        ]
    )
    assert read(spark, values.read_time, expected) == expected


def test_slash_timestamps_are_parsed_month_first_without_seconds(spark):
    expected = {
        "2/1/2015 0:01": to_datetime("2015-02-01 00:01"),
        "02/01/2015 00:01": to_datetime("2015-02-01 00:01"),
        "3/8/2015 2:30": to_datetime("2015-03-08 02:30"),
    } | dict.fromkeys(
        ["2/1/2015 0:01:00", "13/1/2015 0:01", "2/29/2015 0:01", "2/1/15 0:01"]
    )
    assert read(spark, values.read_slash_time, expected) == expected


def test_number_parsing_rejects_java_specific_literals(spark):
    expected = {
        " 40.5 ": 40.5,
        "-73": -73.0,
        "+.5": 0.5,
        "5.": 5.0,
        "4.03e1": 40.3,
    } | dict.fromkeys(
        ["NaN", "Infinity", "40.3d", "0x1p3", "-73,52", "\t1", ".", "1e", "٣", ""]
    )
    assert read(spark, values.read_number, expected) == expected


def test_integer_parsing_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        "1984.0": 1984,
        " 2 ": 2,
        "1.4": 1,
        "2.5": 3,
        "-0.5": -1,
        "0.49999999999999999999": 0,
        "1.984e3": 1984,
        "1e-999999999": 0,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "1e999999999": None,
        "\\N": None,
    }
    assert read(spark, values.read_integer, expected) == expected


def test_ratio_rounds_exact_fraction_half_up(spark):
    pairs = [(201, 200), (1, 8), (0, 3), (10**15 + 1, 8)]
    pairs += [
        (numerator, denominator)
        for numerator in range(0, 90, 7)
        for denominator in (1, 3, 7, 40, 200, 1600)
    ]
    expected = [
        math.floor(100 * Fraction(*pair) + Fraction(1, 2)) / 100 for pair in pairs
    ]
    assert (
        evaluate(spark, ratios.ratio("a", "b"), "a BIGINT, b BIGINT", *pairs)
        == expected
    )


def test_percent_is_null_for_zero_denominator(spark):
    percentage = ratios.percent("a", "b", decimals=3)
    assert evaluate(spark, percentage, "a BIGINT, b BIGINT", (0, 0), (1, 3)) == [
        None,
        33.333,
    ]


def test_seconds_between_uses_truncated_wall_clock_times(spark):
    expected = {
        ("2026-05-01 08:00:00.9", "2026-05-01 08:00:10.1"): 10,
        ("1969-12-31 23:59:58.5", "1970-01-01 00:00:01.5"): 3,
        ("2026-03-08 01:59:00", "2026-03-08 03:01:00"): 3720,
        ("2026-05-01 08:00:01.1", "2026-05-01 08:00:00.9"): -1,
    }
    rows = [(to_datetime(start), to_datetime(stop)) for start, stop in expected]
    column = clock.seconds_between("a", "b")
    assert evaluate(spark, column, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", *rows) == list(
        expected.values()
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    def evaluate_in_dst_gap(column):
        return evaluate(
            spark, column, "t TIMESTAMP_NTZ", to_datetime("2026-03-08 02:44:05.12")
        )[0]

    assert evaluate_in_dst_gap(clock.truncate_to_hour("t")) == datetime(2026, 3, 8, 2)
    assert evaluate_in_dst_gap(clock.truncate_to_interval("t", 15)) == datetime(
        2026, 3, 8, 2, 30
    )
    assert evaluate_in_dst_gap(clock.truncate_to_week("t")) == date(2026, 3, 2)
    assert (
        evaluate_in_dst_gap(clock.format_timestamp_millis("t"))
        == "2026-03-08 02:44:05.120"
    )


def test_truncation_interval_must_divide_an_hour_evenly():
    with pytest.raises(ValueError):
        clock.truncate_to_interval("t", 7)


def test_implausible_birth_years_use_default_age_but_not_default_age_group(spark):
    birth_years = [None, 0, 1899, 1900, 2008, 2009, 2026, 2050, -(2**31)]
    ages = evaluate(spark, riders.age("y", 2026), "y INT", *birth_years)
    age_groups = evaluate(spark, riders.age_group("y", 2026), "y INT", *birth_years)
    assert ages == [35, 35, 35, 126, 18, 17, 0, 35, 35]
    assert age_groups == ["26-35", *["65+"] * 3, "18-25", *["Under 18"] * 3, "65+"]


def test_case_when_applies_rules_in_order_and_escapes_labels(spark):
    label = rules.case_when([("n > 1", "it's"), ("n > 0", "a\\b")], "none")
    assert evaluate(spark, label, "n BIGINT", 2, 1, 0, None) == [
        "it's",
        "a\\b",
        "none",
        "none",
    ]
