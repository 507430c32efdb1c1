"""Anomaly counts and rates broken down by dimension and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.smoothing import with_moving_average
from ledgersift.transactions.cleaning import with_valid_times
from ledgersift.transactions.detector import SAMPLE_DETECTOR, Detector
from ledgersift.workspace import materialize


def compute_rate_cube(
    transactions: DataFrame,
    dimensions: Sequence[str] = ("merchant", "transaction_type", "txn_location"),
    detector: Detector = SAMPLE_DETECTOR,
) -> DataFrame:
    """Compute the anomaly rate for every subset of `dimensions`.

    `rolled_up` is the grouping ID: a bit is set for each rolled-up dimension, with the last dimension as the
    lowest bit. It distinguishes subtotals from null values. Rows are pre-aggregated before building the cube.
    """
    base_counts = (
        detector.flag(transactions)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("rows"), F.count_if("is_anomaly").alias("flagged"))
    )
    cube = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("txn_count"),
        F.sum("flagged").alias("anomalies"),
    )
    return _with_anomaly_rate(
        cube.select("rolled_up", *dimensions, "txn_count", "anomalies")
    )


def compute_daily_trend(
    transactions: DataFrame, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Compute counts, the anomaly rate and its moving average for each day with transactions."""
    daily_counts = (
        with_valid_times(detector.flag(transactions))
        .groupBy(F.col("txn_time").cast("date").alias("txn_date"))
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if("is_zscore_anomaly").alias("zscore_anomalies"),
            F.count_if("is_amount_anomaly").alias("high_amounts"),
            F.count_if("is_anomaly").alias("anomalies"),
        )
    )
    return with_moving_average(
        materialize(_with_anomaly_rate(daily_counts)),
        [],
        ["txn_date"],
        "anomaly_rate",
        name="moving_rate",
    )


def find_heavy_hitters(
    transactions: DataFrame,
    fields: Sequence[str] = ("account_id", "merchant", "txn_location"),
    min_share: float = 0.01,
    detector: Detector = SAMPLE_DETECTOR,
) -> DataFrame:
    """Return the values of `fields` that occur in at least `min_share` of all anomalies, with exact counts."""
    field_values = detector.detect(transactions).unpivot(
        [], list(fields), "field_name", "field_value"
    )
    counts = materialize(
        field_values.groupBy("field_name", "field_value").agg(
            F.count("*").alias("anomalies")
        )
    )
    # Nulls are included, so each field's counts sum to the total number of anomalies.
    total_anomalies = counts.select(F.sum("anomalies") / len(fields)).scalar()
    return counts.where(
        F.col("field_value").isNotNull()
        & (F.col("anomalies") / total_anomalies >= min_share)
    )


def _with_anomaly_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("anomaly_rate", F.col("anomalies") / F.col("txn_count"))
