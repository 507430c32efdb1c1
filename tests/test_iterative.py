"""Jobs with a separate code path for large accounts give the same results on both paths and match brute force."""

import math
import random
from fractions import Fraction
from itertools import accumulate, groupby

import pytest

from ledgersift.plans import screening_sql
from ledgersift.plans.inputs import load_timestamped_transactions, transactions
from ledgersift.plans.inputs_sql import TIMESTAMPED_TRANSACTIONS
from ledgersift.plans.screening import account_level_segments
from ledgersift.transactions.baselines import detect_mad_anomalies
from ledgersift.transactions.clipping import compute_sigma_clipped_profiles
from ledgersift.transactions.levels import segment_by_change_points
from ledgersift.transactions.network import propagate_risk
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.made_up import amounts


def _segments(history: list[tuple[int, float]]) -> list[list[tuple[int, float]]]:
    """Run binary segmentation on `(row_id, amount)` rows using exact arithmetic."""
    log_amounts = [Fraction(math.log1p(abs(amount))) for _, amount in history]
    prefix_sums = [0, *accumulate(log_amounts)]
    prefix_squares = [0, *accumulate(x * x for x in log_amounts)]

    def cost(start, end):
        return (
            prefix_squares[end]
            - prefix_squares[start]
            - (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
        )

    size = len(history)
    unsplit_cost = cost(0, size)
    split_cost, split = min(
        ((cost(0, split) + cost(split, size), split) for split in range(11, size - 10)),
        default=(unsplit_cost, 0),
    )
    if unsplit_cost - split_cost <= max(1, unsplit_cost / 4):
        return [history]
    return _segments(history[:split]) + _segments(history[split:])


def _expected_segments(ordered_rows):
    return [
        (
            account,
            segment_no,
            segment[0][0],
            len(segment),
            sum(amount for _, amount in segment) / len(segment),
        )
        for account, rows in groupby(ordered_rows, key=lambda row: row[0])
        for segment_no, segment in enumerate(_segments([row[1:] for row in rows]), 1)
    ]


def _load_account_histories(warehouse):
    statement = f"SELECT account_id, row_id, amount FROM {TIMESTAMPED_TRANSACTIONS} ORDER BY account_id, txn_time, row_id"
    return run_sql(warehouse, statement)[1]


def test_level_segments_match_brute_force(spark, medium_warehouse):
    assert_same_rows(
        account_level_segments(spark, medium_warehouse),
        _expected_segments(_load_account_histories(medium_warehouse)),
    )


def test_level_segments_match_brute_force_for_mixed_account_sizes(spark, odd_warehouse):
    actual = segment_by_change_points(
        load_timestamped_transactions(spark, odd_warehouse), small_group=60
    )
    assert_same_rows(actual, _expected_segments(_load_account_histories(odd_warehouse)))


@pytest.mark.parametrize("small_group", [0, 1000])
def test_segmentation_handles_nested_and_tied_change_points(spark, small_group):
    rng = random.Random(1)
    df = amounts(
        {
            "STAIRS": [
                level * rng.uniform(0.9, 1.1)
                for level in (10, 100, 2000, 50_000)
                for _ in range(15)
            ],
            # The best splits, after rows 11 and 18, tie on cost, and the minimum segment length allows only one.
            None: [10] * 11 + [1000] * 7 + [(1001**2 / 11) - 1] * 11,
            "SHORT": [1] * 11 + [1000] * 10,
        }
    )
    expected = _expected_segments(
        collect_rows(df.orderBy("row_id").select("account_id", "row_id", "amount"))
    )
    actual = segment_by_change_points(df, small_group=small_group)
    assert_same_rows(
        actual.where("account_id IS NOT NULL"), [row for row in expected if row[0]]
    )
    assert_same_rows(
        actual.where("account_id IS NULL").select("segment_no", "txn_count"),
        [(1, 11), (2, 18)],
    )


def test_near_ties_resolve_identically_for_large_and_small_accounts(spark):
    df = amounts(
        {
            "A": [0] * 11 + [999] * 7 + [999_999.0000015] * 11,
            "B": [0] * 11 + [999] * 7 + [999_999.01] * 11,
        }
    )
    for small_group in (0, 1000):
        segments = segment_by_change_points(df, small_group=small_group).select(
            "account_id", "segment_no", "txn_count"
        )
        assert_same_rows(
            segments, [("A", 1, 11), ("A", 2, 18), ("B", 1, 18), ("B", 2, 11)]
        )


def test_sigma_clipping_matches_sql_for_mixed_account_sizes(spark, odd_warehouse):
    actual = compute_sigma_clipped_profiles(
        transactions(spark, odd_warehouse), small_group=10
    )
    assert_matches_sql(actual, odd_warehouse, screening_sql.SIGMA_CLIPPED_PROFILES)


@pytest.mark.parametrize("small_group", [0, 1000])
def test_sigma_clipping_stops_at_max_rounds(spark, small_group):
    df = amounts({"A": [1] * 30 + [1e2, 1e4, 1e6], "SOLO": [5]})
    profiles = compute_sigma_clipped_profiles(df, max_rounds=2, small_group=small_group)
    assert_same_rows(
        profiles.select("account_id", "rounds", "kept", "removed"),
        [("A", 2, 31, 2), ("SOLO", 0, 1, 0)],
    )


def test_mad_anomalies_match_sql_for_mixed_account_sizes(spark, odd_warehouse):
    actual = detect_mad_anomalies(transactions(spark, odd_warehouse), small_group=60)
    assert_matches_sql(actual, odd_warehouse, screening_sql.ROBUST_MEDIAN_ANOMALIES)


def test_edge_sharding_does_not_change_propagated_risk(spark, odd_warehouse):
    actual = propagate_risk(transactions(spark, odd_warehouse), links_per_shard=4)
    assert_matches_sql(actual, odd_warehouse, screening_sql.RISK_PROPAGATION)
