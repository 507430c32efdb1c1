"""Approximate quantiles and distinct counts from mergeable sketches, avoiding a full sort or distinct."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.clock import month_start
from ledgersift.operators.joins import join_groups
from ledgersift.transactions.detector import (
    ACCOUNT_KEY,
    SAMPLE_DETECTOR,
    MIN_FLAGGABLE_GROUP_SIZE,
    Detector,
)
from ledgersift.workspace import materialize

# 2^14 HyperLogLog registers give distinct account counts a standard error of 0.8%.
SKETCH_BITS = 14

# At this size, a KLL sketch has a normalized rank error below 1/20,000 with 99% confidence.
QUANTILE_SKETCH_SIZE = 65_535
MERGE_LANES = 1_024


def estimate_amount_quantiles(
    transactions: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Estimate amount quantiles per transaction type and `overall`. Results are exact for up to `sketch_size` amounts.

    Each amount is added to one sketch in its input partition. Sketches are merged within `MERGE_LANES` buckets and
    then across them, so even with a million partitions each task merges at most about a thousand per type.
    """
    bucketed = transactions.withColumn(
        "lane", F.spark_partition_id() % MERGE_LANES
    ).groupBy("transaction_type", "lane")
    partial_sketches = bucketed.agg(
        F.kll_sketch_agg_double("amount", sketch_size).alias("sketch")
    )
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = partial_sketches.rollup("transaction_type").agg(
        (F.grouping("transaction_type") == 1).alias("overall"),
        F.kll_sketch_get_n_double(merged_sketch).alias("txn_count"),
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(probabilities)).alias(
            "amounts"
        ),
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(permilles))).alias("place", "permille")
    )
    amount = F.get("amounts", "place").alias("amount")
    return exploded.select(
        "overall", "transaction_type", "permille", "txn_count", amount
    )


def estimate_account_iqr_bounds(
    transactions: DataFrame, iqr_multiplier: float = 3.0, accuracy: int = 500
) -> DataFrame:
    """Compute per-account bounds `iqr_multiplier` IQRs beyond the approximate quartiles, and count the outliers."""
    quartiles = transactions.groupBy("account_id").agg(
        F.count("*").alias("txn_count"),
        F.percentile_approx("amount", [0.25, 0.75], accuracy).alias("quartiles"),
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    # The estimates depend on row order. Materialize them so that all downstream reads see the same bounds.
    bounds = materialize(
        quartiles.where(F.col("txn_count") >= MIN_FLAGGABLE_GROUP_SIZE).select(
            "account_id",
            "txn_count",
            q1.alias("q1"),
            q3.alias("q3"),
            (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
        )
    )
    is_outlier = ~F.col("amount").between(F.col("low_fence"), F.col("high_fence"))
    with_bounds = join_groups(transactions, bounds, ACCOUNT_KEY, "txn_count").where(
        F.col("txn_count").isNotNull()
    )
    return with_bounds.groupBy(*bounds.columns).agg(
        F.count_if(is_outlier).alias("outliers")
    )


def write_account_sketches(
    transactions: DataFrame, folder: str, detector: Detector = SAMPLE_DETECTOR
) -> None:
    """Write HyperLogLog sketches of all accounts and of flagged accounts, per merchant and load month."""
    # Hash the account ID because sketches ignore empty strings.
    account_hash = F.when(F.col("account_id").isNotNull(), F.xxhash64("account_id"))
    (
        detector.flag(transactions)
        .where(F.col("merchant").isNotNull())
        .groupBy("merchant", month_start(F.col("load_date")).alias("load_month"))
        .agg(
            F.hll_sketch_agg(account_hash, SKETCH_BITS).alias("accounts"),
            F.hll_sketch_agg(
                F.when(F.col("is_anomaly"), account_hash), SKETCH_BITS
            ).alias("flagged_accounts"),
        )
        .write.parquet(folder)
    )


def estimate_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each merchant's distinct accounts from the stored sketches, per month and overall (null month)."""
    sketches = spark.read.parquet(folder)
    sketch_cols = ("accounts", "flagged_accounts")
    all_months = sketches.groupBy("merchant").agg(
        *(F.hll_union_agg(name).alias(name) for name in sketch_cols)
    )
    combined = sketches.unionByName(all_months, allowMissingColumns=True)
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_cols}
    )
