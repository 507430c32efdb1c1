"""Additional anomaly screening queries: alternative baselines, sequence patterns and account network analysis."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.inputs import load_timestamped_transactions, transactions
from ledgersift.transactions import baselines, network, patterns
from ledgersift.transactions.clipping import compute_sigma_clipped_profiles
from ledgersift.transactions.levels import segment_by_change_points
from ledgersift.transactions.profiles import compute_monthly_drift


def peer_group_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect anomalies within peer groups defined by merchant and transaction type."""
    return baselines.detect_peer_group_anomalies(transactions(spark, warehouse))


def trailing_window_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect outlier amounts against each account's trailing 30-day baseline."""
    return baselines.detect_trailing_window_anomalies(
        load_timestamped_transactions(spark, warehouse)
    )


def leave_one_out_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect outlier amounts against an account baseline that excludes the scored transaction."""
    return baselines.detect_leave_one_out_anomalies(transactions(spark, warehouse))


def robust_median_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect outlier amounts per account using the median absolute deviation (MAD)."""
    return baselines.detect_mad_anomalies(transactions(spark, warehouse))


def daily_activity_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect days on which an account's transaction count or total amount is unusually high."""
    return baselines.detect_daily_activity_anomalies(
        load_timestamped_transactions(spark, warehouse)
    )


def location_change_flags(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect location changes within an hour of the account's previous transaction."""
    return patterns.detect_location_changes(
        load_timestamped_transactions(spark, warehouse)
    )


def split_amount_flags(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect split transactions: large amounts that only exceed the threshold when summed over 24 hours."""
    return patterns.detect_split_transactions(
        load_timestamped_transactions(spark, warehouse)
    )


def double_charges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect distinct transactions that duplicate a charge within ten minutes."""
    return patterns.detect_duplicate_charges(
        load_timestamped_transactions(spark, warehouse)
    )


def account_baseline_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute month-over-month drift in each account's mean amount."""
    return compute_monthly_drift(load_timestamped_transactions(spark, warehouse))


def account_level_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Segment each account's history at change points in its spending level."""
    return segment_by_change_points(load_timestamped_transactions(spark, warehouse))


def sigma_clipped_profiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute account baselines after removing outliers with up to ten sigma-clipping iterations."""
    return compute_sigma_clipped_profiles(transactions(spark, warehouse))


def anomaly_rings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find connected components of accounts linked by anomalies at the same merchant on the same day."""
    return network.find_anomaly_rings(transactions(spark, warehouse))


def risk_propagation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score account risk by propagating anomaly rates through shared merchants."""
    return network.propagate_risk(transactions(spark, warehouse))
