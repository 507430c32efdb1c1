"""Tests for the z-score and high-amount rules, reason messages and reports, against hand-computed results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersift.functions.formatting import format_amount
from ledgersift.sources.tables import PARSED_AMOUNT_TRANSACTION_SCHEMA
from ledgersift.transactions import reports
from ledgersift.transactions.detector import (
    POPULATION_DETECTOR,
    SAMPLE_DETECTOR,
    Detector,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import amounts, frame

pytestmark = pytest.mark.usefixtures("spark")

Z, HIGH = "Z-Score Anomaly", "High Amount"
AMOUNTS_BY_ACCOUNT = {
    None: [100] * 19 + [1000],
    "DIP": [1000] * 19 + [100],
    "BOTH": [100] * 19 + [60_000],
    "SPLIT": [90] * 5 + [110] * 5 + [200],
    "SMALL": [100] * 8 + [40_000],
    "SOLO": [75_000],
    "FLAT": [50_000] * 3,
    "OVER": [50_000.01],
    "REFUND": [-60_000],
    "HUGE": [12_345_678.9],
}


def _detect_anomalies(detector):
    return detector.detect(amounts(AMOUNTS_BY_ACCOUNT)).select(
        "account_id", F.round("zscore", 6), "anomaly_types"
    )


def test_sample_detector():
    high_amount_only = [(account, 0.0, [HIGH]) for account in ("SOLO", "OVER", "HUGE")]
    zscore_anomalies = [
        (None, 4.248529, [Z]),
        ("DIP", 4.248529, [Z]),
        ("BOTH", 4.248529, [Z, HIGH]),
    ]
    assert_same_rows(
        _detect_anomalies(SAMPLE_DETECTOR), zscore_anomalies + high_amount_only
    )


def test_population_detector_uses_signed_zscores_and_flags_more_rows():
    high_amount_only = [(account, 0.0, [HIGH]) for account in ("SOLO", "OVER", "HUGE")]
    zscore_anomalies = [
        (None, 4.358899, [Z]),
        ("DIP", -4.358899, [Z]),
        ("BOTH", 4.358899, [Z, HIGH]),
        ("SPLIT", 3.001501, [Z]),
    ]
    assert_same_rows(
        _detect_anomalies(POPULATION_DETECTOR), zscore_anomalies + high_amount_only
    )


def test_thresholds_are_configurable():
    anomalies_df = Detector(z_limit=5, amount_limit=70_000).detect(
        amounts(AMOUNTS_BY_ACCOUNT)
    )
    assert_same_rows(anomalies_df.select("account_id"), [("SOLO",), ("HUGE",)])


def test_reason_messages():
    sample_reasons, population_reasons = (
        dict(
            collect_rows(
                detector.detect(amounts(AMOUNTS_BY_ACCOUNT)).select(
                    "account_id", "reason"
                )
            )
        )
        for detector in (SAMPLE_DETECTOR, POPULATION_DETECTOR)
    )
    assert (
        sample_reasons["DIP"] == "Transaction amount 100.0 (z-score: 4.25) is unusual."
    )
    assert (
        population_reasons["DIP"]
        == "Transaction amount 100.0 (z-score: -4.36) is unusual."
    )
    assert (
        sample_reasons["HUGE"]
        == population_reasons["HUGE"]
        == "Transaction amount 1.23456789E7 exceeds threshold."
    )
    assert sample_reasons["BOTH"] == (
        "Transaction amount 60000.0 (z-score: 4.25) is unusual.; Transaction amount 60000.0 exceeds threshold."
    )


@pytest.mark.parametrize(
    "detector, shown",
    [
        (SAMPLE_DETECTOR, ["3.12", "1,234.50"]),
        (POPULATION_DETECTOR, ["3.13", "1234.50"]),
    ],
)
def test_zscore_rounding_and_formatting_differ_by_detector(detector, shown):
    flagged_df = detector.judge(
        frame([(1.0, 3.125), (1.0, 1234.5)], "amount double, zscore double")
    )
    assert_same_rows(
        flagged_df.select("reason"),
        [(f"Transaction amount 1.0 (z-score: {z}) is unusual.",) for z in shown],
    )


def test_format_amount_uses_shortest_representation():
    cases = [
        (60_000.0, "60000.0"),
        (9_999_999.99, "9999999.99"),
        (1.25e7, "1.25E7"),
        (-0.0005, "-5.0E-4"),
    ]
    cases += [
        (2e23, "2.0E23"),
        (-8.41e21, "-8.41E21"),
        (1.2345678901234567e300, "1.2345678901234567E300"),
    ]
    df = frame([case[:1] for case in cases], "amount double")
    assert_same_rows(
        df.select("amount", format_amount(F.col("amount")).alias("text")), cases
    )


def test_zscore_of_exactly_three_is_never_flagged():
    at_threshold = {
        f"A{n}": [n / 7] * 9 * (1 + n % 2) + [n * 3.3] * (1 + n % 2)
        for n in range(1, 200)
    }
    assert POPULATION_DETECTOR.detect(amounts(at_threshold).repartition(5)).isEmpty()


def test_overflow_in_statistics_does_not_flag_entire_account():
    anomalies_df = SAMPLE_DETECTOR.detect(
        amounts({"A": [1.7e308, 1.7e308, -1.7e308, *range(20)]})
    )
    assert_same_rows(anomalies_df.select("anomaly_types"), [([HIGH],), ([HIGH],)])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-1000, 1000), min_size=1, max_size=30),
    st.integers(1, 500),
    st.integers(-(10**5), 10**5),
)
def test_zscores_are_invariant_to_shift_scale_and_row_order(values, factor, shift):
    df = amounts(
        {
            "plain": values,
            "moved": [value * factor + shift for value in reversed(values)],
        }
    )
    scores = collect_rows(POPULATION_DETECTOR.score(df).select("account_id", "zscore"))
    original, transformed = (
        sorted(score for account, score in scores if account == name)
        for name in ("plain", "moved")
    )
    assert original == pytest.approx(transformed, abs=1e-9)


def test_summary_counts_each_row_once_in_total_and_once_per_label():
    assert_same_rows(
        reports.summary(SAMPLE_DETECTOR.detect(amounts(AMOUNTS_BY_ACCOUNT))),
        [
            ("Total", 6, "Total anomalies detected: 6"),
            (Z, 3, "Z-Score Anomaly: 3"),
            (HIGH, 4, "High Amount    : 4"),
        ],
    )


def test_anomaly_detail_renders_text_verbatim_and_nulls_as_null():
    df = frame(
        [(" 1-1-2024 8:00", "T1", None, 60_000.0, "100% Shop", "Purchase", None)],
        PARSED_AMOUNT_TRANSACTION_SCHEMA,
    )
    assert SAMPLE_DETECTOR.detect(df).select(reports.format_anomaly_detail()).first()[
        0
    ].split("\n") == [
        "Time:  1-1-2024 8:00",
        "Types: High Amount",
        "Reason: Transaction amount 60000.0 exceeds threshold.",
        "Transaction Details:",
        "  TransactionID: T1",
        "  AccountID: null",
        "  Amount: 60000.0",
        "  Merchant: 100% Shop",
        "  TransactionType: Purchase",
        "  Location: null",
        "-" * 50,
    ]
