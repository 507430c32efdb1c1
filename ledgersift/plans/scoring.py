"""Queries for each stage of transaction anomaly detection: parsing, scoring, flagging, reasons and reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.moments import Moments
from ledgersift.plans.inputs import transactions
from ledgersift.sources.tables import read_table
from ledgersift.transactions import reports
from ledgersift.transactions.cleaning import with_parsed_amounts, with_parsed_times
from ledgersift.transactions.detector import (
    POPULATION_DETECTOR,
    SAMPLE_DETECTOR,
    to_flat_records,
    to_nested_records,
)
from ledgersift.transactions.profiles import compute_account_profiles

_ROW = ("row_id", "account_id", "amount")


def clean_amount(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse each raw amount as a number, returning null for invalid values."""
    return with_parsed_amounts(read_table(spark, warehouse, "raw_txns")).select(
        "row_id", "amount"
    )


def parse_timestamp(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse each day-first timestamp string, returning null for invalid values."""
    return with_parsed_times(read_table(spark, warehouse, "raw_txns")).select(
        "row_id", "txn_time"
    )


def drop_invalid_amounts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the transactions with valid amounts, which are used to compute statistics."""
    return transactions(spark, warehouse)


def account_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the per-account baseline statistics used by both detectors."""
    return compute_account_profiles(transactions(spark, warehouse))


def score_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each transaction with its account statistics, absolute and signed z-scores and both anomaly flags."""
    baseline = Moments.named("baseline")
    return SAMPLE_DETECTOR.flag(transactions(spark, warehouse)).select(
        *_ROW,
        baseline.mean.alias("mean_amount"),
        baseline.deviation().alias("sample_deviation"),
        "zscore",
        POPULATION_DETECTOR.zscore().alias("signed_zscore"),
        "is_zscore_anomaly",
        "is_amount_anomaly",
    )


def account_window_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each transaction with its account's overall mean and sample standard deviation."""
    return score_transactions(spark, warehouse).select(
        *_ROW, "mean_amount", "sample_deviation"
    )


def zscore_sample_abs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each transaction's absolute z-score using the sample standard deviation."""
    return SAMPLE_DETECTOR.score(transactions(spark, warehouse)).select(*_ROW, "zscore")


def zscore_population_signed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each transaction's signed z-score using the population standard deviation."""
    return POPULATION_DETECTOR.score(transactions(spark, warehouse)).select(
        *_ROW, "zscore"
    )


def flag_zscore(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag whether each transaction is a z-score outlier for its account."""
    return SAMPLE_DETECTOR.flag(transactions(spark, warehouse)).select(
        "row_id", "zscore", "is_zscore_anomaly"
    )


def flag_high_amount(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag whether each transaction exceeds the amount threshold."""
    is_high_amount = SAMPLE_DETECTOR.amount_rule().fires
    return transactions(spark, warehouse).select(
        "row_id", "amount", is_high_amount.alias("is_amount_anomaly")
    )


def filter_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row per transaction flagged by either rule."""
    return _detect_anomalies(spark, warehouse).select(*_ROW, "zscore")


def anomaly_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the labels of the rules triggered by each anomaly."""
    return _detect_anomalies(spark, warehouse).select("row_id", "anomaly_types")


def explode_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Explode anomalies into one row per anomaly and label."""
    return reports.explode_by_label(_detect_anomalies(spark, warehouse)).select(
        "row_id", "label"
    )


def reason_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the reason each anomaly was flagged, using absolute z-scores."""
    return _detect_anomalies(spark, warehouse).select("row_id", "reason")


def reason_text_signed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the reason the population detector flagged each anomaly, using signed z-scores."""
    return POPULATION_DETECTOR.detect(transactions(spark, warehouse)).select(
        "row_id", "reason"
    )


def anomaly_flat(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return anomalies as flat records with the seven transaction fields, labels and a reason."""
    return to_flat_records(_detect_anomalies(spark, warehouse))


def anomaly_nested(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the population detector's anomalies as a typed transaction struct, labels and a reason."""
    return to_nested_records(
        with_parsed_times(POPULATION_DETECTOR.detect(transactions(spark, warehouse)))
    )


def anomaly_total(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count all anomalies."""
    return reports.total(_detect_anomalies(spark, warehouse))


def anomaly_type_breakdown(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count anomalies per label."""
    return reports.count_by_label(_detect_anomalies(spark, warehouse)).select(
        "label", "anomalies"
    )


def breakdown_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format each label's anomaly count as a report line."""
    return reports.count_by_label(_detect_anomalies(spark, warehouse)).select(
        "label", "report_line"
    )


def anomaly_detail_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format a human-readable detail report for each anomaly."""
    return _detect_anomalies(spark, warehouse).select(
        "row_id", reports.format_anomaly_detail().alias("report")
    )


def anomaly_detail_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format a detail report for each anomaly from the population detector, using signed z-scores."""
    anomalies = POPULATION_DETECTOR.detect(transactions(spark, warehouse))
    return anomalies.select("row_id", reports.format_anomaly_detail().alias("report"))


def _detect_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    return SAMPLE_DETECTOR.detect(transactions(spark, warehouse))
