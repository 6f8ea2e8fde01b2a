"""Tests for column expressions, covering boundary values and nulls."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsmetrics.functions import dates
from opsmetrics.functions.aging import AGE_BUCKETS, Bucket, bucketize
from opsmetrics.functions.amounts import safe_divide, total, sum_or_zero
from opsmetrics.functions.columns import to_flag, is_true, row_hash, is_zero_or_null
from opsmetrics.functions.text import (
    ci_in,
    ci_like,
    composite_key,
    map_labels,
    source_key,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def values_of(spark):
    """Return a function that evaluates an expression for each value of column ``x``, preserving input order."""

    def evaluate(expression, data_type: str, *values) -> list:
        df = make_df(spark, f"n int, x {data_type}", *enumerate(values))
        return [value for _, value in collect_sorted_rows(df.select("n", expression))]

    return evaluate


def test_age_bucket_bounds_are_inclusive(values_of):
    labels = values_of(
        bucketize("x"), "int", -1, 0, 30, 31, 60, 61, 90, 91, 120, 121, None
    )
    assert labels == [
        None,
        "0-30",
        "0-30",
        "31-60",
        "31-60",
        "61-90",
        "61-90",
        "91-120",
        "91-120",
        "121+",
        None,
    ]


def test_every_non_negative_age_matches_exactly_one_bucket(spark):
    match_count = sum(to_flag(bucket.holds("id")) for bucket in AGE_BUCKETS)
    assert collect_sorted_rows(spark.range(1000).select(match_count).distinct()) == [
        (1,)
    ]


def test_values_between_buckets_get_fallback_label(values_of):
    labels = values_of(
        bucketize("x", [Bucket(0, 1), Bucket(2)], "other"),
        "double",
        1.0,
        1.5,
        2.0,
        None,
    )
    assert labels == ["0-1", "other", "2+", "other"]


def test_string_comparisons_ignore_case_but_not_whitespace(values_of):
    statuses = ("POSTED", "voided", " Posted", None)
    assert values_of(ci_in("x", "Posted", "Voided"), "string", *statuses) == [
        True,
        True,
        False,
        None,
    ]
    assert values_of(
        map_labels("x", {"Posted": "in", "Voided": "out"}), "string", *statuses
    ) == ["in", "out", None, None]


@pytest.mark.parametrize(
    ("pattern", "text", "fits"),
    [
        ("%emergency", "ALDER EMERGENCY", True),
        ("%emergency", "Emergency Overflow", False),
        ("%end%", "Weekend\nClinic", True),
        ("_ OR", "É or", True),
        ("_ OR", " OR", False),
        ("a.c", "abc", False),
        ("ct\\%", "CT\\MRI", True),
        ("ct\\", "CT\\", True),
        ("%", None, None),
    ],
)
def test_ci_like_matches_full_string_and_has_no_escape_character(
    values_of, pattern, text, fits
):
    assert values_of(ci_like("x", pattern), "string", text) == [fits]


def test_keys_treat_null_as_empty_string(values_of):
    assert values_of(source_key(5, "x"), "bigint", 6021, None) == ["5~6021", "5~"]
    assert values_of(composite_key(F.lit("7~1"), "x"), "date", "2024-06-01", None) == [
        "7~1|2024-06-01",
        "7~1|",
    ]


def test_null_conditions_are_treated_as_false(values_of):
    assert values_of(is_true(F.col("x") > 0), "int", 1, 0, None) == [True, False, False]
    assert values_of(to_flag(F.col("x") > 0), "int", 1, 0, None) == [1, 0, 0]
    assert values_of(is_zero_or_null("x"), "int", 1, 0, None) == [False, True, True]


def test_row_hash_distinguishes_null_positions(spark):
    df = make_df(spark, "a string, b string", ("x", None), (None, "x"), ("x", None))
    assert df.select(row_hash("a", "b")).distinct().count() == 2


def test_sums_are_exact_and_return_null_or_zero_for_all_null_groups(spark):
    df = make_df(
        spark,
        "k int, x decimal(18,2)",
        (1, "9999999999999999.99"),
        (1, "0.02"),
        (2, None),
    )
    sums = df.groupBy("k").agg(
        total("x"), sum_or_zero("x"), sum_or_zero("x", where=F.col("x") < 1)
    )
    expected_total = Decimal("10000000000000000.01")
    assert collect_sorted_rows(sums) == [
        (1, expected_total, expected_total, Decimal("0.02")),
        (2, None, 0, 0),
    ]


def test_safe_divide_returns_null_unless_denominator_is_positive(values_of):
    assert values_of(safe_divide(F.lit(1), "x"), "int", 4, 0, -4, None) == [
        0.25,
        None,
        None,
        None,
    ]


def test_timestamps_are_unaffected_by_dst_transition(values_of):
    dst_gap_time = "2024-03-10 02:30:00.997"
    start_time = dates.timestamp_literal(datetime(2024, 3, 10, 1, 30, 1))
    assert values_of(dates.format_timestamp("x"), "timestamp_ntz", dst_gap_time) == [
        "2024-03-10 02:30:00"
    ]
    assert values_of(
        dates.minutes_between(start_time, "x"),
        "timestamp_ntz",
        dst_gap_time,
        "2024-03-10 03:30:01",
    ) == [59, 120]
    assert values_of(
        dates.seconds_between(start_time, "x"), "timestamp_ntz", dst_gap_time
    ) == [Decimal("3599.997")]
    assert values_of(
        dates.hour_index("x") - dates.hour_index(start_time),
        "timestamp_ntz",
        dst_gap_time,
    ) == [1]


def test_is_midnight_matches_only_exact_start_of_day(values_of):
    timestamps = ("2024-06-11 00:00", "2024-06-11 00:00:00.000001", None)
    assert values_of(dates.is_midnight("x"), "timestamp_ntz", *timestamps) == [
        True,
        False,
        None,
    ]


def test_month_boundaries_handle_leap_years(values_of):
    timestamps = ("2023-02-28 23:45", "2024-02-28 00:00", "2024-01-31 00:00")
    assert values_of(dates.is_month_end("x"), "timestamp_ntz", *timestamps) == [
        True,
        False,
        True,
    ]
    assert values_of(dates.month_start("x"), "timestamp_ntz", *timestamps) == [
        "2023-02-01",
        "2024-02-01",
        "2024-01-01",
    ]
    assert values_of(dates.month_end("x", 1), "timestamp_ntz", *timestamps) == [
        "2023-03-31",
        "2024-03-31",
        "2024-02-29",
    ]
