"""Data quality reports and queries that maintain stored tables incrementally."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bars.quality import compute_feed_quality
from ledgersift.jobs.audit_trail import AuditTrail
from ledgersift.jobs.backfill import DailyDetectionJob
from ledgersift.jobs.bar_table import BarTable
from ledgersift.jobs.ledger import Ledger
from ledgersift.plans.inputs import transactions
from ledgersift.sources.tables import read_table
from ledgersift.streaming.replay import split_into_batches, compute_batch_boundaries
from ledgersift.transactions.cleaning import deduplicate
from ledgersift.transactions.corrections import find_changed_alerts
from ledgersift.transactions.quality import (
    find_account_misspellings,
    compute_delivery_quality,
)
from ledgersift.workspace import create_scratch_folder

BATCHES = 2


def delivery_quality_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the invalid, late, future-dated and duplicate rows in each daily delivery."""
    return compute_delivery_quality(read_table(spark, warehouse, "raw_txns"))


def misspelled_accounts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find account ids that differ from a more common id only in case or surrounding spaces."""
    return find_account_misspellings(read_table(spark, warehouse, "raw_txns"))


def bar_quality_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the data quality issues that distort moving averages or charts, per symbol."""
    return compute_feed_quality(read_table(spark, warehouse, "price_bars"))


def dedupe_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest version of each transaction, with the number of copies received."""
    return deduplicate(transactions(spark, warehouse).drop("load_date"))


def merge_corrections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the corrections feed into the ledger in batches and return the resulting transactions."""
    ledger = Ledger(spark, create_scratch_folder(spark, "ledger"))
    ledger.start(read_table(spark, warehouse, "raw_txns"))
    corrections = read_table(spark, warehouse, "txn_corrections")
    for index, batch in enumerate(
        split_into_batches(corrections, "change_id", BATCHES)
    ):
        ledger.merge(batch, f"corrections-{index}")
    return ledger.transactions()


def transaction_audit_trail(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the audit trail in batches and return every transaction version with its validity period."""
    audit_trail = AuditTrail(spark, create_scratch_folder(spark, "audit-trail"))
    audit_trail.start(read_table(spark, warehouse, "raw_txns"))
    corrections = read_table(spark, warehouse, "txn_corrections")
    for index, batch in enumerate(
        split_into_batches(corrections, "change_id", BATCHES)
    ):
        audit_trail.add(batch, f"corrections-{index}")
    return audit_trail.versions()


def rescore_after_corrections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the alerts raised or cleared by corrections."""
    return find_changed_alerts(
        read_table(spark, warehouse, "raw_txns"),
        read_table(spark, warehouse, "txn_corrections"),
    )


def daily_detection_backfill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill daily anomalies using only the data loaded by each day. Runs resume from stored baselines."""
    raw_txns = read_table(spark, warehouse, "raw_txns")
    job = DailyDetectionJob(spark, create_scratch_folder(spark, "daily-detection"))
    for end_date in compute_batch_boundaries(raw_txns, "load_date", BATCHES):
        job.run(raw_txns, through=end_date)
    return job.anomalies()


def upsert_bars_refresh_average(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the bar feed in batches and return the stored bars with their moving average."""
    table = BarTable(spark, create_scratch_folder(spark, "bars"))
    for index, batch in enumerate(
        split_into_batches(
            read_table(spark, warehouse, "price_bars"), "bar_id", BATCHES
        )
    ):
        table.upsert(batch, f"feed-{index}")
    return table.bars()
