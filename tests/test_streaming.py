"""Streaming jobs neither lose nor duplicate records when interrupted mid-batch."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgersift.plans import streams_sql
from ledgersift.plans.inputs import load_timestamped_transactions
from ledgersift.plans.streams import STREAM_START, stream_model_refresh
from ledgersift.sources.tables import SCHEMAS, read_table
from ledgersift.sources.transaction_files import stream_files
from ledgersift.streaming.alerts import (
    FixedBaselineAlerts,
    HighAmountAlerts,
    LiveAnomalyTable,
    RunningBaselineAlerts,
)
from ledgersift.streaming.bars import DailyCandles, MovingAverages
from ledgersift.streaming.follow_up import AlertFollowUp, union_alerts_and_reviews
from ledgersift.streaming.fraud import RefreshingFraudScores, combine_feeds
from ledgersift.streaming.replay import replay_table, split_into_batches
from ledgersift.streaming.transactions import (
    AccountProfiles,
    TransactionDeduplicator,
    HourlyTotals,
)
from ledgersift.transactions.cleaning import with_valid_amounts
from ledgersift.transactions.evaluation import labelled
from tests.comparing import assert_matches_sql, assert_same_rows, roc_area, collect_rows
from tests.made_up import CSV_HEADER, START, frame, write_lines
from tests.stopping import stop_after_commit, stop_before_commit


def _read_stream(spark, input_dir, schema):
    input_dir.mkdir()
    return spark.readStream.schema(schema).parquet(str(input_dir))


def _run_with_restarts(job, source_df, order_col, input_dir):
    """Run the job on two batches, interrupting the second before and after its commit, then letting it finish."""
    stream = _read_stream(source_df.sparkSession, input_dir, source_df.schema)
    first_batch, second_batch = split_into_batches(source_df, order_col, 2)
    first_batch.write.mode("append").parquet(str(input_dir))
    job.catch_up(stream)
    second_batch.write.mode("append").parquet(str(input_dir))
    with stop_before_commit():
        job.catch_up(stream)
    with stop_after_commit():
        job.catch_up(stream)
    job.catch_up(stream)
    return stream


@pytest.mark.parametrize(
    "job_class, table, order, statement",
    [
        (
            TransactionDeduplicator,
            "raw_txns",
            "row_id",
            streams_sql.STREAM_DEDUPE_TRANSACTIONS,
        ),
        (
            RunningBaselineAlerts,
            "raw_txns",
            "row_id",
            streams_sql.STREAM_RUNNING_ZSCORE,
        ),
        (LiveAnomalyTable, "raw_txns", "row_id", streams_sql.STREAM_ANOMALY_TABLE),
        (DailyCandles, "price_bars", "bar_id", streams_sql.STREAM_DAILY_CANDLES),
    ],
    ids=["first_arrivals", "running_baselines", "live_anomalies", "daily_candles"],
)
def test_restarts_do_not_change_the_result(
    spark, tmp_path, odd_warehouse, job_class, table, order, statement
):
    job = job_class(spark, str(tmp_path / "job"))
    _run_with_restarts(
        job, read_table(spark, odd_warehouse, table), order, tmp_path / "inbox"
    )
    assert_matches_sql(job.result(), odd_warehouse, statement)


def test_account_profile_state_survives_batch_replay(spark, tmp_path, odd_warehouse):
    raw_df = read_table(spark, odd_warehouse, "raw_txns")
    is_final_batch = F.month("load_date") == 2
    job = AccountProfiles(spark, str(tmp_path / "job"))
    stream = _run_with_restarts(
        job, raw_df.where(~is_final_batch), "row_id", tmp_path / "inbox"
    )
    raw_df.where(is_final_batch).write.mode("append").parquet(str(tmp_path / "inbox"))
    job.catch_up(stream)
    assert_matches_sql(job.result(), odd_warehouse, streams_sql.STREAM_ACCOUNT_PROFILES)


def test_fixed_baselines_are_fitted_only_once(spark, tmp_path, odd_warehouse):
    raw_df = read_table(spark, odd_warehouse, "raw_txns")
    is_streamed = F.col("load_date") >= STREAM_START
    job = FixedBaselineAlerts(spark, str(tmp_path / "job"))
    job.learn(raw_df.where(~is_streamed))
    job.learn(raw_df)
    _run_with_restarts(job, raw_df.where(is_streamed), "row_id", tmp_path / "inbox")
    assert_matches_sql(
        job.result(), odd_warehouse, streams_sql.STREAM_SCORE_AGAINST_BASELINE
    )


def test_every_timestamped_row_is_aggregated_hourly_or_quarantined(
    spark, tmp_path, odd_warehouse
):
    job = HourlyTotals(spark, str(tmp_path / "job"))
    _run_with_restarts(
        job,
        read_table(spark, odd_warehouse, "raw_txns"),
        "load_date",
        tmp_path / "inbox",
    )
    assert_matches_sql(job.result(), odd_warehouse, streams_sql.STREAM_HOURLY_TOTALS)
    delays = [row.delay_days for row in job.set_aside().select("delay_days").collect()]
    assert min(delays) < 0 and max(delays) > 3
    aggregated_count = job.result().agg(F.sum("txn_count")).first()[0]
    assert (
        aggregated_count + len(delays)
        == load_timestamped_transactions(spark, odd_warehouse).count()
    )


def test_every_bar_is_averaged_or_quarantined(spark, tmp_path, odd_warehouse):
    bars_df = read_table(spark, odd_warehouse, "price_bars")
    job = MovingAverages(spark, str(tmp_path / "job"))
    _run_with_restarts(job, bars_df, "bar_id", tmp_path / "inbox")
    assert_matches_sql(job.result(), odd_warehouse, streams_sql.STREAM_MOVING_AVERAGE)
    assert_same_rows(
        job.result().select("bar_id").union(job.set_aside().select("bar_id")),
        bars_df.select("bar_id"),
    )


def test_new_rows_raise_and_retract_alert_for_earlier_row(spark, tmp_path):
    job = LiveAnomalyTable(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    stream = _read_stream(spark, input_dir, SCHEMAS["raw_txns"])
    for row_ids, amount, expected_alerts in [
        ([0], "1000", []),
        (range(1, 20), "100", [(0,)]),
        (range(20, 30), "1000", []),
    ]:
        rows = [(row_id, START.date(), None, None, None, amount) for row_id in row_ids]
        frame(rows, SCHEMAS["raw_txns"]).write.mode("append").parquet(str(input_dir))
        job.catch_up(stream)
        assert_same_rows(job.result().select("row_id"), expected_alerts)


def test_late_revision_lowers_daily_high_regardless_of_age(spark, tmp_path):
    job = DailyCandles(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    stream = _read_stream(spark, input_dir, SCHEMAS["price_bars"])
    for bar_id, high_price in enumerate([9.0, 3.0]):
        bar = (bar_id, "X", START.replace(year=1), 1.0, high_price, 1.0, 2.0, 5)
        frame([bar], SCHEMAS["price_bars"]).write.mode("append").parquet(str(input_dir))
        job.catch_up(stream)
    assert_same_rows(job.result().select("high_price", "volume"), [(3.0, 5)])


def test_high_amount_alert_is_emitted_once_per_input_line(spark, tmp_path):
    job = HighAmountAlerts(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    write_lines(
        input_dir / "a.csv",
        CSV_HEADER,
        't,T1,A,"60,000"',
        't,T1,A,"60,000"',
        "t,T2,A,50000",
    )
    with stop_after_commit():
        job.catch_up(stream_files(spark, str(input_dir)))
    write_lines(input_dir / "b.csv", CSV_HEADER, "t,T3,A,1e7")
    job.catch_up(stream_files(spark, str(input_dir)))
    assert_same_rows(job.result().select("transaction_id"), [("T1",), ("T1",), ("T3",)])


def test_alert_outcome_is_emitted_only_when_final(spark, tmp_path):
    job = AlertFollowUp(spark, str(tmp_path / "job"))
    next_day = START + timedelta(1)
    next_week = START + timedelta(7)
    stream = union_alerts_and_reviews(
        *(
            _read_stream(spark, tmp_path / table, SCHEMAS[table])
            for table in ("raw_txns", "txn_reviews")
        )
    )

    def write_and_process_batch(alerts, reviews):
        raw_rows = [
            (row_id, alert_time.date(), None, txn_id, None, "60,000")
            for row_id, alert_time, txn_id in alerts
        ]
        for table, rows in (("raw_txns", raw_rows), ("txn_reviews", reviews)):
            frame(rows, SCHEMAS[table]).write.mode("append").parquet(
                str(tmp_path / table)
            )
        job.catch_up(stream)

    write_and_process_batch(
        [(1, START, "tied"), (2, START, "late"), (3, START, None)],
        [("tied", next_day, False), ("ahead", next_day, False)],
    )
    assert job.result().isEmpty()
    with stop_before_commit():
        write_and_process_batch(
            [(4, next_day, "ahead"), (5, next_day, "late")],
            [
                ("tied", next_day, True),
                ("late", next_day, None),
                ("late", next_week, True),
            ],
        )
    job.catch_up(stream)
    finalized_outcomes = [
        (1, "fraud", next_day),
        (2, "overdue", None),
        (3, "overdue", None),
        (4, "cleared", next_day),
    ]
    assert_same_rows(
        job.result().select("row_id", "outcome", "reviewed_at"), finalized_outcomes
    )
    job.close()
    assert_same_rows(
        job.result().select("row_id", "outcome", "reviewed_at"),
        [*finalized_outcomes, (5, "fraud", next_week)],
    )


def _expected_features_on_arrival(raw_df):
    """Compute the expected point-in-time features, row by row in arrival order.

    Maps each `row_id` to (account row count, level score, merchant rarity, location rarity).
    """
    log_amounts_by_account = defaultdict(list)
    txn_counts = Counter()
    features = {}
    for row in with_valid_amounts(raw_df).orderBy("load_date", "row_id").collect():
        log_amounts = log_amounts_by_account[row.account_id]
        merchant_key = ("merchant", row.account_id, row.merchant)
        location_key = ("place", row.account_id, row.txn_location)
        log_amounts.append(round(math.log1p(abs(row.amount)), 4))
        txn_counts.update([merchant_key, location_key])
        mean = sum(log_amounts) / len(log_amounts)
        variance = (sum((log_amount - mean) ** 2 for log_amount in log_amounts) + 5) / (
            len(log_amounts) + 5
        )
        features[row.row_id] = (
            len(log_amounts),
            (log_amounts[-1] - mean) / math.sqrt(variance),
            0.0 if row.merchant is None else 1 / txn_counts[merchant_key],
            (
                0.0
                if row.txn_location is None
                else 1 - txn_counts[location_key] / len(log_amounts)
            ),
        )
    return features


def _assert_scored_on_arrival(scores_df, raw_df):
    features_df = scores_df.select(
        "row_id", "account_rows", "level_score", "merchant_rarity", "location_rarity"
    )
    assert_same_rows(
        features_df,
        [
            (row_id, *values)
            for row_id, values in _expected_features_on_arrival(raw_df).items()
        ],
    )


def test_features_have_no_lookahead_regardless_of_batch_count(
    spark, tmp_path, odd_warehouse
):
    raw_df, reviews_df = (
        read_table(spark, odd_warehouse, table) for table in ("raw_txns", "txn_reviews")
    )
    job = RefreshingFraudScores(spark, str(tmp_path))
    _assert_scored_on_arrival(
        replay_table(
            job, combine_feeds(raw_df, reviews_df.limit(0)), "arrived_on", waves=5
        ),
        raw_df,
    )


def test_first_batch_uses_zscore_rule_and_later_batches_use_newer_models(
    spark, small_warehouse
):
    features = _expected_features_on_arrival(
        read_table(spark, small_warehouse, "raw_txns")
    )
    scores = stream_model_refresh(spark, small_warehouse).orderBy("load_date").collect()
    versions = [row.model_version for row in scores]
    assert (
        len(scores) == len(features)
        and versions == sorted(versions)
        and set(versions) == {0, 1, 2}
    )
    for row in scores[: versions.count(0)]:
        capped_zscore = min(abs(features[row.row_id][1]), 4)
        assert row.fraud_score == pytest.approx(
            1 / (1 + math.exp(-1.5 * (capped_zscore - 3)))
        )


def test_fraud_model_is_refreshed_and_survives_restarts(
    spark, tmp_path, medium_warehouse
):
    raw_df, reviews_df = (
        read_table(spark, medium_warehouse, table)
        for table in ("raw_txns", "txn_reviews")
    )
    job = RefreshingFraudScores(spark, str(tmp_path / "job"))
    _run_with_restarts(
        job, combine_feeds(raw_df, reviews_df), "arrived_on", tmp_path / "inbox"
    )

    scores_df = job.result()
    _assert_scored_on_arrival(scores_df, raw_df)
    assert RefreshingFraudScores(spark, str(tmp_path / "job")).current_model()[0] == 2
    labelled_rows = collect_rows(
        labelled(scores_df, reviews_df).select(
            "model_version", "fraud_score", "is_fraud"
        )
    )
    rule_auc, model_auc = (
        roc_area([row[1:] for row in labelled_rows if row[0] == version])
        for version in (0, 1)
    )
    assert model_auc > max(rule_auc, 0.85)
