"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgersift.plans import estimates
from ledgersift.plans.inputs import transactions
from ledgersift.plans.inputs_sql import FLAGGED, TRANSACTIONS
from ledgersift.plans.review import audit_sample
from ledgersift.transactions import sketches
from ledgersift.transactions.triage import draw_audit_sample
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["medium_warehouse", "odd_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def _sorted_amounts(warehouse, group_key):
    return dict(
        run_sql(
            warehouse,
            f"SELECT {group_key}, list(amount ORDER BY amount) FROM {TRANSACTIONS} GROUP BY 1",
        )[1]
    )


def _rank_error(sorted_values, estimate, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate must be an amount that occurs"
    target_rank = len(sorted_values) * quantile
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_quantiles(spark, warehouse):
    groups = {
        (False, txn_type): values
        for txn_type, values in _sorted_amounts(warehouse, "transaction_type").items()
    }
    groups[True, None] = sorted(value for values in groups.values() for value in values)
    rows = collect_rows(estimates.approx_amount_quantiles(spark, warehouse))
    assert len({row[:3] for row in rows}) == len(rows) == 4 * len(groups)
    for is_overall, txn_type, permille, count, amount in rows:
        assert count == len(groups[is_overall, txn_type])
        assert (
            _rank_error(groups[is_overall, txn_type], amount, permille / 1000)
            <= count / 10_000 + 1
        )


def test_quantiles_beyond_sketch_capacity_with_more_partitions_than_merge_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "MERGE_LANES", 3)
    size = 3_000_000
    # The amounts are a permutation of 0 to size - 1, and multiples of 3 have a null transaction type.
    amounts_df = spark.range(size, numPartitions=16).selectExpr(
        f"double(id * 1000003 % {size}) AS amount"
    )
    txns_df = amounts_df.selectExpr(
        "amount", "if(amount % 3 = 0, NULL, 'Purchase') AS transaction_type"
    )
    rows = collect_rows(sketches.estimate_amount_quantiles(txns_df))

    expected_counts = {
        (True, None): size,
        (False, None): size // 3,
        (False, "Purchase"): 2 * size // 3,
    }
    assert Counter(row[:2] for row in rows) == dict.fromkeys(expected_counts, 4)
    for is_overall, txn_type, permille, count, amount in rows:
        assert (
            count == expected_counts[is_overall, txn_type]
            and abs(amount / size - permille / 1000) <= 1 / 10_000
        )


def test_iqr_fences(spark, warehouse):
    amounts_by_account = {
        key: values
        for key, values in _sorted_amounts(warehouse, "account_id").items()
        if len(values) >= 11
    }
    rows = collect_rows(estimates.approx_account_fences(spark, warehouse))
    assert Counter(row[0] for row in rows) == Counter(amounts_by_account.keys())
    for account, count, q1, q3, lower_fence, upper_fence, outlier_count in rows:
        values = amounts_by_account[account]
        assert count == len(values)
        assert (
            max(_rank_error(values, q1, 0.25), _rank_error(values, q3, 0.75))
            <= count / 500 + 1
        )
        assert (lower_fence, upper_fence) == (q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
        assert outlier_count == sum(
            not lower_fence <= value <= upper_fence for value in values
        )


def test_distinct_accounts(spark, warehouse):
    _, exact_rows = run_sql(
        warehouse,
        f"""
        SELECT merchant, month, count(DISTINCT account_id), count(DISTINCT account_id) FILTER (is_anomaly)
        FROM (SELECT *, date_trunc('month', load_date)::DATE AS month FROM {FLAGGED} WHERE merchant IS NOT NULL)
        GROUP BY merchant, ROLLUP (month)""",
    )
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    rows = collect_rows(estimates.approx_distinct_accounts(spark, warehouse))
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        for estimate, exact_count in zip(row[2:], exact_counts[row[:2]]):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_audit_sample_is_uniform_within_strata_weighted_and_deterministic(
    spark, warehouse
):
    _, strata_rows = run_sql(
        warehouse,
        f"""
        SELECT date_trunc('month', load_date)::DATE, is_anomaly, list(row_id ORDER BY row_id)
        FROM {FLAGGED} GROUP BY ALL""",
    )
    strata = {row[:2]: row[2] for row in strata_rows}
    sample = collect_rows(audit_sample(spark, warehouse))

    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(100, len(ids)) for key, ids in strata.items()
    }
    assert all(row[4] == max(1, len(strata[row[1:3]]) / 100) for row in sample)
    relative_ranks = [
        (strata[row[1:3]].index(row[0]) + 0.5) / len(strata[row[1:3]]) for row in sample
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1.5 / math.sqrt(
        len(relative_ranks)
    )
    assert_same_rows(
        draw_audit_sample(transactions(spark, warehouse).repartition(5)), sample
    )
