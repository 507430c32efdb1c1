"""Per-account baseline statistics and month-over-month drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.clock import month_start
from ledgersift.functions.moments import Moments
from ledgersift.operators.rules import exceeds
from ledgersift.transactions.detector import (
    SAMPLE_DETECTOR,
    MIN_FLAGGABLE_GROUP_SIZE,
    Z_THRESHOLD,
)


def compute_account_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each account's count, mean, standard deviations and whether it has enough rows for the z-score rule."""
    baseline = Moments.named("baseline")
    return SAMPLE_DETECTOR.baselines(transactions).select(
        "account_id",
        baseline.count.alias("txn_count"),
        baseline.mean.alias("mean_amount"),
        baseline.deviation(population=True).alias("population_deviation"),
        baseline.deviation().alias("sample_deviation"),
        (baseline.count >= MIN_FLAGGABLE_GROUP_SIZE).alias("can_flag"),
    )


def compute_monthly_drift(
    transactions: DataFrame, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute `shift`, the z-score of each account's monthly mean against the previous calendar month.

    `drifted` marks a change in spending level, which makes the account's all-time baseline unreliable.
    `shift` is null if the previous month had no transactions, too few transactions or zero variance.
    """
    monthly_stats = transactions.groupBy(
        "account_id", month_start(F.col("txn_time")).alias("txn_month")
    ).agg(*Moments.of("amount").aliased("month"))
    # Each window partition has one row per month, so its size is bounded by the date range.
    month_window = Window.partitionBy("account_id").orderBy("txn_month")
    is_consecutive = F.lag("txn_month").over(month_window) == F.add_months(
        "txn_month", -1
    )
    lagged = Moments(
        *(F.lag(name).over(month_window) for name in Moments.names("month"))
    )
    with_previous = monthly_stats.select(
        "*", *lagged.where(is_consecutive).aliased("previous")
    )

    current = Moments.named("month")
    previous = Moments.named("previous")
    return with_previous.select(
        "account_id",
        "txn_month",
        current.count.alias("txn_count"),
        current.mean.alias("mean_amount"),
        previous.mean.alias("previous_mean"),
        F.when(
            previous.count >= MIN_FLAGGABLE_GROUP_SIZE, previous.zscore(current.mean)
        ).alias("shift"),
    ).withColumn("drifted", exceeds(F.abs("shift"), z_threshold))
