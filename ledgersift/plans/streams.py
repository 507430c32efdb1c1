"""Queries that replay warehouse history through the streaming jobs in batches, restarting the job for each."""

from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.sources.tables import read_table
from ledgersift.streaming.alerts import (
    FixedBaselineAlerts,
    HighAmountAlerts,
    LiveAnomalyTable,
    RunningBaselineAlerts,
)
from ledgersift.streaming.bars import DailyCandles, MovingAverages
from ledgersift.streaming.follow_up import AlertFollowUp, union_alerts_and_reviews
from ledgersift.streaming.fraud import RefreshingFraudScores, combine_feeds
from ledgersift.streaming.replay import (
    replay_table,
    replay_transaction_files,
    create_staged_stream,
)
from ledgersift.streaming.transactions import (
    AccountProfiles,
    TransactionDeduplicator,
    HourlyTotals,
)
from ledgersift.workspace import create_scratch_folder

# Fixed baselines are computed from transactions loaded before this date.
STREAM_START = date(2024, 4, 1)


def stream_high_amount_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Emit high-amount alerts as CSV files arrive."""
    job = HighAmountAlerts(spark, create_scratch_folder(spark, "high-amounts"))
    return replay_transaction_files(job, read_table(spark, warehouse, "txn_csv_lines"))


def stream_alert_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Match each high-amount alert to its first review outcome within a week, or mark it overdue."""
    txn_stream, txn_batches = create_staged_stream(
        read_table(spark, warehouse, "raw_txns"), "load_date"
    )
    review_stream, review_batches = create_staged_stream(
        read_table(spark, warehouse, "txn_reviews"), F.col("reviewed_at").cast("date")
    )
    job = AlertFollowUp(spark, create_scratch_folder(spark, "follow-up"))
    for _ in zip_longest(txn_batches, review_batches):
        job.catch_up(union_alerts_and_reviews(txn_stream, review_stream))
    job.close()
    return job.result()


def stream_dedupe_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate transactions, keeping the first record to arrive."""
    job = TransactionDeduplicator(spark, create_scratch_folder(spark, "first-arrivals"))
    return replay_table(job, read_table(spark, warehouse, "raw_txns"), "row_id")


def stream_score_against_baseline(spark: SparkSession, warehouse: str) -> DataFrame:
    """Emit alerts for transactions loaded on or after STREAM_START, using stored baselines from earlier loads."""
    raw_txns = read_table(spark, warehouse, "raw_txns")
    job = FixedBaselineAlerts(spark, create_scratch_folder(spark, "fixed-baselines"))
    job.learn(raw_txns.where(F.col("load_date") < STREAM_START))
    return replay_table(
        job, raw_txns.where(F.col("load_date") >= STREAM_START), "row_id"
    )


def stream_running_zscore(spark: SparkSession, warehouse: str) -> DataFrame:
    """Emit alerts by scoring each transaction against all of its account's previous transactions."""
    job = RunningBaselineAlerts(
        spark, create_scratch_folder(spark, "running-baselines")
    )
    return replay_table(job, read_table(spark, warehouse, "raw_txns"), "row_id")


def stream_account_profiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Incrementally update the account baseline table with each micro-batch."""
    job = AccountProfiles(spark, create_scratch_folder(spark, "profiles"))
    return replay_table(job, read_table(spark, warehouse, "raw_txns"), "row_id")


def stream_anomaly_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Update the main detector's anomaly table as baselines change."""
    job = LiveAnomalyTable(spark, create_scratch_folder(spark, "live-anomalies"))
    return replay_table(job, read_table(spark, warehouse, "raw_txns"), "row_id")


def stream_hourly_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate counts and amounts by hour and transaction type for records within the allowed lateness."""
    job = HourlyTotals(spark, create_scratch_folder(spark, "hourly-totals"))
    return replay_table(job, read_table(spark, warehouse, "raw_txns"), "load_date")


def stream_moving_average(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the moving average for each symbol, dropping out-of-order bars."""
    job = MovingAverages(spark, create_scratch_folder(spark, "moving-averages"))
    return replay_table(job, read_table(spark, warehouse, "price_bars"), "bar_id")


def stream_daily_candles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Maintain daily candles, updating them as late and revised bars arrive."""
    job = DailyCandles(spark, create_scratch_folder(spark, "daily-candles"))
    return replay_table(job, read_table(spark, warehouse, "price_bars"), "bar_id")


def stream_model_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each transaction for fraud on arrival and record the model version used."""
    feed = combine_feeds(
        read_table(spark, warehouse, "raw_txns"),
        read_table(spark, warehouse, "txn_reviews"),
    )
    scores = replay_table(
        RefreshingFraudScores(spark, create_scratch_folder(spark, "fraud-scores")),
        feed,
        "arrived_on",
    )
    return scores.select(
        "row_id", "transaction_id", "load_date", "fraud_score", "model_version"
    )
