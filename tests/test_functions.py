"""Tests for parsing, time arithmetic and statistical moments. The malformed inputs are synthetic."""

import statistics
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersift.functions import clock
from ledgersift.functions.moments import Moments
from ledgersift.functions.parsing import (
    parse_amount,
    parse_bar_time,
    parse_strict_amount,
    parse_transaction_time,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import frame

pytestmark = pytest.mark.usefixtures("spark")


def test_amount_parsers_require_finite_decimals_and_only_lenient_ignores_commas():
    cases = [
        ("12.5", 12.5, 12.5),
        (" -12.5 ", -12.5, -12.5),
        ("+.5", 0.5, 0.5),
        ("1e5", 100_000.0, 100_000.0),
        ("1,234.50", 1234.5, None),
        ("1.234,56", 1.23456, None),
    ]
    invalid = [
        None,
        "",
        " ",
        ",",
        "abc",
        "$5",
        "(5.00)",
        "NaN",
        "inf",
        "1e999",
        "5d",
        "0x10",
        "1 2",
        "\t5",
        "5\n",
    ]
    cases += [(text, None, None) for text in invalid]
    df = frame([case[:1] for case in cases], "text string")
    assert_same_rows(
        df.select(
            "text", parse_amount(F.col("text")), parse_strict_amount(F.col("text"))
        ),
        cases,
    )


def test_parse_transaction_time_accepts_only_valid_day_first_timestamps():
    cases = [
        ("13-01-2023 08:00", datetime(2023, 1, 13, 8)),
        (" 1-2-2023 8:5 ", datetime(2023, 2, 1, 8, 5)),
        ("29-02-2024 23:59", datetime(2024, 2, 29, 23, 59)),
        ("10-03-2024 02:30", datetime(2024, 3, 10, 2, 30)),
    ]
    invalid = [
        None,
        "",
        "junk",
        "32-01-2023 08:00",
        "01-13-2023 08:00",
        "29-02-2023 08:00",
        "01-01-2023 24:00",
    ]
    invalid += [
        "01-01-2023",
        "01-01-23 08:00",
        "2023-01-01 08:00",
        "01-01-2023 08:00:00",
        "01-01-2023 08:00\n",
    ]
    cases += [(text, None) for text in invalid]
    df = frame([case[:1] for case in cases], "text string")
    assert_same_rows(df.select("text", parse_transaction_time(F.col("text"))), cases)


def test_parse_bar_time_accepts_only_one_format():
    cases = [("2024-03-10 02:30:15", datetime(2024, 3, 10, 2, 30, 15))]
    cases += [
        (text, None)
        for text in (
            "2024-03-10",
            "2024-03-10T02:30:15",
            "2024-02-30 00:00:00",
            "n/a",
            None,
        )
    ]
    df = frame([case[:1] for case in cases], "text string")
    assert_same_rows(df.select("text", parse_bar_time(F.col("text"))), cases)


def test_time_arithmetic_ignores_session_timezone_and_handles_pre_epoch_timestamps():
    dst_gap_time = datetime(2024, 3, 10, 2, 45, 59)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    time_col = F.col("time")
    result_df = frame(
        [(dst_gap_time,), (pre_epoch_time,)], "time timestamp_ntz"
    ).select(
        clock.period_start(time_col, 30).alias("slot"),
        clock.period_start(time_col, clock.WEEK).alias("week"),
        clock.month_start(time_col).alias("month"),
        clock.format_iso_minute(time_col).alias("label"),
    )
    assert collect_rows(result_df) == [
        (
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 4),
            date(2024, 3, 1),
            "2024-03-10T02:45",
        ),
        (
            datetime(1969, 12, 31, 23, 30),
            datetime(1969, 12, 29),
            date(1969, 12, 1),
            "1969-12-31T23:59",
        ),
    ]


cents = st.integers(-(10**8), 10**8).map(lambda amount_cents: amount_cents / 100)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(cents, max_size=6), st.lists(cents, min_size=2, max_size=6))
def test_merged_moments_match_moments_of_combined_values(left, right):
    df = frame(
        [(value, None) for value in left] + [(None, value) for value in right],
        "a double, b double",
    )
    merged = Moments.named("a").merge(Moments.named("b"))
    partials_df = df.agg(*Moments.of("a").aliased("a"), *Moments.of("b").aliased("b"))
    combined = left + right
    expected = (len(combined), statistics.fmean(combined), statistics.stdev(combined))
    assert tuple(
        partials_df.select(merged.count, merged.mean, merged.deviation()).first()
    ) == pytest.approx(expected)


def test_constant_values_have_exactly_zero_stddev_and_null_zscore():
    moments = Moments.of("value")
    df = frame([(0.1,)] * 97, "value double").repartition(7)
    assert tuple(
        df.agg(moments.mean, moments.deviation(), moments.zscore(F.lit(5.0))).first()
    ) == (0.1, 0.0, None)


def test_stddev_is_numerically_stable_with_large_offset():
    df = frame([(1e12 + step,) for step in range(101)], "value double").repartition(5)
    assert df.agg(Moments.of("value").deviation()).first()[0] == pytest.approx(
        statistics.stdev(range(101)), rel=1e-5
    )
