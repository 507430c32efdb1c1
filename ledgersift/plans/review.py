"""Queries for alert triage and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.inputs import transactions
from ledgersift.sources.tables import read_table
from ledgersift.transactions import breakdowns, evaluation, rule_mining, triage


def daily_review_queue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 20 anomalies by z-score for each load date."""
    return triage.build_review_queue(transactions(spark, warehouse))


def account_risk_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank accounts with anomalies by total absolute flagged amount."""
    return triage.rank_accounts_by_risk(transactions(spark, warehouse))


def anomaly_episodes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sessionize each account's anomalies into episodes with a one-hour inactivity gap."""
    return triage.sessionize_anomalies(transactions(spark, warehouse))


def anomaly_context(spark: SparkSession, warehouse: str) -> DataFrame:
    """Enrich each anomaly with previous amounts, a nearby transaction count and a new-merchant flag."""
    return triage.get_anomalies_with_context(transactions(spark, warehouse))


def audit_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """Draw a weighted sample of 100 flagged and 100 unflagged transactions per month."""
    return triage.draw_audit_sample(transactions(spark, warehouse))


def anomaly_rate_cube(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the anomaly rate over a cube of merchant, transaction type and location."""
    return breakdowns.compute_rate_cube(transactions(spark, warehouse))


def daily_anomaly_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute daily anomaly counts, the anomaly rate and its moving average."""
    return breakdowns.compute_daily_trend(transactions(spark, warehouse))


def heavy_hitter_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find accounts, merchants and locations that appear in at least 1% of all anomalies."""
    return breakdowns.find_heavy_hitters(transactions(spark, warehouse))


def compare_detector_variants(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the transactions flagged by the sample and population z-score rules."""
    return evaluation.compare_variants(transactions(spark, warehouse))


def threshold_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count alerts for each of 30 combinations of z-score and amount thresholds."""
    return evaluation.sweep_thresholds(transactions(spark, warehouse))


def rule_precision_recall(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute precision and recall of the z-score and amount rules against analyst labels."""
    return evaluation.compute_precision_recall(
        transactions(spark, warehouse), read_table(spark, warehouse, "txn_reviews")
    )


def tune_thresholds(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the thresholds that maximize F1 against analyst labels for each transaction type."""
    return evaluation.find_best_thresholds(
        transactions(spark, warehouse), read_table(spark, warehouse, "txn_reviews")
    )


def mine_fraud_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine minimal merchant, type, location, time and amount patterns whose matches are mostly labeled fraud."""
    reviews = read_table(spark, warehouse, "txn_reviews")
    return rule_mining.mine_minimal_fraud_patterns(
        transactions(spark, warehouse), reviews
    )
