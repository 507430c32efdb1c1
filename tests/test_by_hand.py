"""Hand-computed edge cases for each query, independent of the SQL statements. All rows are synthetic."""

import math
import statistics
from datetime import timedelta

import pytest

from ledgersift.plans import files, learning, prices, review, scoring, screening, upkeep
from tests.comparing import assert_same_rows
from tests.made_up import CSV_HEADER, START, write_warehouse

MINUTES_PER_DAY = 24 * 60
HIGH_AMOUNT = 60_000


def at(minutes):
    return START + timedelta(minutes=minutes)


def txn(
    amount,
    minute=0,
    account="A",
    key=None,
    merchant="Shop",
    kind="Purchase",
    place="Town",
):
    txn_time = "soon" if minute is None else f"{at(minute):%d-%m-%Y %H:%M}"
    return txn_time, key, account, str(amount), merchant, kind, place


def make_bars_from_closes(symbol, closes):
    return [
        (symbol, at(minute), 1.0, 1.0, 1.0, float(close), 1)
        for minute, close in enumerate(closes)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows. Transactions and bars get sequential IDs from 0."""

    def run_query(query, txns=(), bars=(), **tables):
        tables["raw_txns"] = [
            (row_id, START.date(), *row) for row_id, row in enumerate(txns)
        ]
        tables["price_bars"] = [(bar_id, *bar) for bar_id, bar in enumerate(bars)]
        return query(spark, write_warehouse(tmp_path, tables))

    return run_query


def test_zscore_threshold_is_exclusive(run):
    at_threshold = [3, -3, *[0] * 17]
    above_threshold = [3.000000001, -3, *[0] * 17]
    rows = [
        txn(amount, account=name)
        for name, values in (("A", at_threshold), ("B", above_threshold))
        for amount in values
    ]
    flagged_df = run(scoring.score_transactions, rows).where("is_zscore_anomaly")
    assert_same_rows(flagged_df.select("account_id", "amount"), [("B", 3.000000001)])


def test_episode_continues_across_gap_of_exactly_sixty_minutes(run):
    rows = [
        txn(HIGH_AMOUNT, 59, None),
        txn(HIGH_AMOUNT, 119, None, merchant=None),
        txn(5, 150, None),
        txn(HIGH_AMOUNT, 180, None),
    ]
    expected = [
        (None, at(59), at(119), 2, 120_000.0, 1),
        (None, at(180), at(180), 1, 60_000.0, 1),
    ]
    assert_same_rows(
        run(review.anomaly_episodes, [*rows, txn(HIGH_AMOUNT, None, None)]), expected
    )


def test_context_window_includes_one_day_boundary_and_breaks_ties_by_arrival_order(run):
    rows = [
        *(txn(amount, 0) for amount in range(1, 6)),
        txn(6, 1),
        txn(HIGH_AMOUNT, MINUTES_PER_DAY + 1, merchant="New"),
    ]
    rows += [
        txn(7, MINUTES_PER_DAY + 1, merchant="New"),
        txn(8, 2 * MINUTES_PER_DAY + 1),
        txn(9, 2 * MINUTES_PER_DAY + 2),
    ]
    rows.append(txn(HIGH_AMOUNT, 0, None, merchant=None))
    expected = [
        (6, "A", 60_000.0, [2.0, 3.0, 4.0, 5.0, 6.0], 3, True),
        (10, None, 60_000.0, [], 0, False),
    ]
    assert_same_rows(run(review.anomaly_context, rows), expected)


def test_accounts_tied_to_the_cent_have_same_rank_and_cumulative_share(run):
    rows = [
        txn(60_000.004, account=None),
        txn(HIGH_AMOUNT, account=None),
        txn(120_000),
        txn(1),
        txn(HIGH_AMOUNT, account="B"),
    ]
    expected = [
        (None, 2, 2, 120_000.0, 1, 0.8),
        ("A", 2, 1, 120_000.0, 1, 0.8),
        ("B", 1, 1, 60_000.0, 3, 1.0),
    ]
    assert_same_rows(run(review.account_risk_ranking, rows), expected)


def test_sweep_thresholds_are_exclusive(run):
    # In this nine-row account, 10,000 and -10,000 both have an absolute z-score of exactly 2.
    rows = [
        *map(txn, [10_000, -10_000, *[0] * 7]),
        txn(25_000, account=None),
        txn(25_001, account=None),
    ]
    sweep_df = run(review.threshold_sweep, rows)
    assert sweep_df.count() == 30
    expected = [(2.0, 10_000, 0, 2, 2, 1), (2.0, 25_000, 0, 1, 1, 1)]
    assert_same_rows(sweep_df.where("z_limit = 2 AND anomalies > 0"), expected)


def test_tuning_breaks_ties_by_highest_thresholds(run):
    rows = [
        txn(20_000, key="fraud", kind=None),
        txn(7_000, key="fine", kind=None),
        txn(9, key="other"),
    ]
    reviews = [("fraud", START, True), ("fine", START, False), ("other", START, False)]
    assert_same_rows(
        run(review.tune_thresholds, rows, txn_reviews=reviews),
        [(None, 6.0, 15_000, 1.0)],
    )


def test_precision_and_recall_use_latest_transaction_versions_and_verdicts(run):
    rows = [
        txn(HIGH_AMOUNT, key="resent"),
        txn(5, key="resent"),
        txn(HIGH_AMOUNT, key="tied"),
        txn(HIGH_AMOUNT, key="cleared"),
        txn(HIGH_AMOUNT),
    ]
    reviews = [
        ("resent", START, True),
        ("tied", START, True),
        ("tied", START, False),
        ("unknown", START, True),
    ]
    reviews += [
        ("cleared", at(0), True),
        ("cleared", at(1), False),
        ("cleared", at(2), None),
    ]
    untriggered_metrics = (0, 0, 2, None, 0.0)
    triggered_metrics = (2, 1, 1, 0.5, 0.5)
    expected = [
        ("zscore", *untriggered_metrics),
        ("both", *untriggered_metrics),
        ("amount", *triggered_metrics),
        ("either", *triggered_metrics),
    ]
    assert_same_rows(
        run(review.rule_precision_recall, rows, txn_reviews=reviews), expected
    )


def test_rule_mining_returns_only_minimal_qualifying_patterns(run):
    groups = [
        (True, 5, "Bad", "Port"),
        (False, 5, "Bad", "Town"),
        (False, 5, "Shop", "Port"),
    ]
    groups.append((True, 1e15 - 1, None, None))
    rows, reviews = [], []
    for i, (is_fraud, amount, merchant, location) in enumerate(groups * 5):
        rows.append(txn(amount, None, key=str(i), merchant=merchant, place=location))
        reviews.append((str(i), START, is_fraud))
    expected = [
        ("Bad", None, "Port", None, None, 5, 5, 1.0),
        (None, None, None, None, 15, 5, 5, 1.0),
    ]
    assert_same_rows(run(review.mine_fraud_rules, rows, txn_reviews=reviews), expected)


def test_deleting_transaction_clears_its_alert_and_raises_masked_alert(run):
    rows = [
        *(txn(10, key=str(i)) for i in range(12)),
        txn(900, key="masked"),
        txn(HIGH_AMOUNT, key="huge"),
    ]
    corrections = [
        (1, at(5), True, None, "huge", *[None] * 5),
        (2, at(4), False, *txn(HIGH_AMOUNT, key="huge")),
    ]
    expected = [
        ("huge", "cleared", "A", 60_000.0, True),
        ("masked", "raised", "A", 900.0, False),
    ]
    assert_same_rows(
        run(upkeep.rescore_after_corrections, rows, txn_corrections=corrections),
        expected,
    )


def test_double_charges_match_within_ten_minutes_and_exclude_resent_transactions(run):
    rows = [
        txn(5, 0, key="a"),
        txn(5, 0, key="a"),
        txn("5.00", 10, key="b"),
        txn(5, 21, key="c"),
        txn(5, 22),
    ]
    assert_same_rows(
        run(screening.double_charges, rows), [("b", "a", "A", "Shop", 5.0, at(10), 10)]
    )


def test_location_change_is_flagged_only_within_sixty_minutes(run):
    visits = [(0, "Town"), (1, " TOWN "), (30, " "), (61, "Port"), (122, "Town")]
    rows = [txn(5, minute, place=location) for minute, location in visits]
    assert_same_rows(
        run(screening.location_change_flags, rows),
        [(3, "A", at(61), "port", 1, "town", 60)],
    )


def test_crossover_requires_prior_direction_and_skips_equal_averages(run):
    bars = make_bars_from_closes("X", [10] * 23 + [34] * 30 + [10])
    assert_same_rows(
        run(prices.moving_average_crossovers, bars=bars),
        [("X", at(53), "below", 26.0, 33.0)],
    )


def test_backtest_position_lags_signal_by_one_bar(run):
    bars = make_bars_from_closes(
        "X", [10] * 23 + [20, 40, 10, 5, 5, 10]
    ) + make_bars_from_closes("SOLO", [7])
    expected = [
        ("X", 29, 2, math.log(1 / 8), 0.0, math.log(16)),
        ("SOLO", 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(run(prices.backtest_average_strategy, bars=bars), expected)


def test_band_break_requires_full_window_with_nonzero_variance(run):
    # These twenty closes have mean 10 and sample standard deviation 1.
    baseline = [7, 13, 9.5, 9.5, 10.5, 10.5, *[10] * 14]
    bars = make_bars_from_closes("AT", [*baseline, 13]) + make_bars_from_closes(
        "OVER", [*baseline, 6.5]
    )
    bars += make_bars_from_closes("SHORT", [*baseline[1:], 99]) + make_bars_from_closes(
        "FLAT", [10] * 20 + [99]
    )
    assert_same_rows(
        run(prices.rolling_band_breaks, bars=bars),
        [("OVER", at(20), 6.5, 10.0, 1.0, -3.5)],
    )


def test_resampling_includes_period_start_and_uses_latest_complete_revision(run):
    bars = [("X", at(239), 2.0, 9.0, 1.0, 3.0, 7), ("X", at(0), 1.0, 4.0, 0.5, 2.0, 1)]
    bars += [
        ("X", at(239), 2.0, 5.0, 1.0, 4.0, 2),
        ("X", at(239), *[None] * 5),
        ("X", at(240), 4.0, 6.0, 3.0, 5.0, 4),
    ]
    expected = [
        ("X", "4h", at(0), 1.0, 5.0, 0.5, 4.0, 3, 2),
        ("X", "4h", at(240), 4.0, 6.0, 3.0, 5.0, 4, 1),
    ]
    expected += [
        ("X", timeframe, START, 1.0, 6.0, 0.5, 5.0, 7, 3)
        for timeframe in ("day", "week")
    ]
    assert_same_rows(run(prices.resample_bars, bars=bars), expected)


def test_bar_anomaly_labels_are_ordered_and_rounding_error_is_not_flagged(run):
    bars = [("X", at(minute), 1.1, 2.0, 1.0, 1.2, 5) for minute in range(15)] + [
        ("X", at(15), 2.1, 9.0, 1.0, 2.2, 900)
    ]
    anomalies_df = run(prices.detect_bar_anomalies, bars=bars).select(
        "bar_id", "anomaly_types"
    )
    assert_same_rows(anomalies_df, [(15, ["Price Range", "Volume"])])


def test_forecast_requires_twenty_training_examples(run):
    closes = [10 + i * i % 7 for i in range(28)]
    log_returns = [
        math.log(close / previous) for previous, close in zip(closes, closes[1:])
    ]
    slope, intercept = statistics.linear_regression(
        log_returns[1:21], log_returns[2:22]
    )
    model_forecasts = [
        closes[i - 1] * math.exp(intercept + slope * log_returns[i - 2])
        for i in range(23, 28)
    ]
    baseline_forecasts = [statistics.fmean(closes[i - 3 : i]) for i in range(23, 28)]
    rmses = [
        math.dist(forecasts, closes[23:]) / math.sqrt(5)
        for forecasts in (model_forecasts, baseline_forecasts)
    ]
    model_df = run(
        learning.next_close_model,
        bars=make_bars_from_closes("X", closes)
        + make_bars_from_closes("SHORT", closes[:27]),
    )
    assert_same_rows(model_df, [("X", slope, intercept, 5, *rmses)])


def test_invalid_line_is_counted_once_under_first_validation_error(run):
    lines = [
        CSV_HEADER,
        " 1-1-2024 0:0 ,,, 5 ,,,",
        "",
        "soon,,,n/a,,,",
        '1-1-2024 0:0,,,"1,200",,,',
        CSV_HEADER,
    ]
    archive = [(1, line_no, line) for line_no, line in enumerate(lines, 1)] + [
        (2, 1, CSV_HEADER)
    ]
    expected = [(1, 5, 1, 2, 1, 3, False), (2, 0, 0, 0, 0, None, True)]
    assert_same_rows(
        run(files.validate_transaction_files, txn_csv_lines=archive), expected
    )
