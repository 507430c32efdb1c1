"""Approximate queries computed from sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.inputs import transactions
from ledgersift.transactions import sketches
from ledgersift.workspace import create_scratch_folder


def approx_amount_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate amount quantiles per transaction type and overall, for comparison with the amount threshold."""
    return sketches.estimate_amount_quantiles(transactions(spark, warehouse))


def approx_account_fences(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate each account's IQR outlier bounds and count the amounts outside them."""
    return sketches.estimate_account_iqr_bounds(transactions(spark, warehouse))


def approx_distinct_accounts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate total and flagged distinct account counts per merchant from persisted monthly sketches."""
    sketch_dir = f"{create_scratch_folder(spark, 'sketches')}/merchants"
    sketches.write_account_sketches(transactions(spark, warehouse), sketch_dir)
    return sketches.estimate_distinct_accounts(spark, sketch_dir)
