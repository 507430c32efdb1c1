"""Queries over raw text files restored from the warehouse's line archives."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs.bar_loading import load_complete_bars
from ledgersift.jobs.charting import chart_bar_files
from ledgersift.jobs.detection import (
    detect_lenient,
    detect_strict,
    report_summary,
    write_report,
)
from ledgersift.jobs.loading import TransactionLoader
from ledgersift.jobs.moving_average import export_moving_average
from ledgersift.plans.inputs import restore_bar_files, restore_transaction_files
from ledgersift.sources.bar_files import (
    conform_to_bar_schema,
    read_inferred,
    read_typed,
)
from ledgersift.sources.csv_export import export_csv, read_export
from ledgersift.sources.tables import read_table
from ledgersift.sources.transaction_files import read_lenient, read_strict
from ledgersift.transactions.quality import validate_files
from ledgersift.workspace import create_scratch_folder


def detect_anomalies_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the main job on dirty CSV files, returning flat anomaly rows with labels and reasons (sample stddev)."""
    return detect_lenient(spark, restore_transaction_files(spark, warehouse))


def detect_anomalies_population(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return nested anomaly rows with signed population z-scores from CSV files that pass strict validation."""
    return detect_strict(spark, restore_transaction_files(spark, warehouse))


def anomaly_summary_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the lenient detector's total and per-label anomaly counts."""
    return report_summary(spark, restore_transaction_files(spark, warehouse))


def anomaly_summary_population(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the strict detector's total and per-label anomaly counts."""
    return report_summary(
        spark, restore_transaction_files(spark, warehouse), strict=True
    )


def anomaly_report_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the anomaly report for dirty CSV files and return one text block per anomaly."""
    return write_report(
        spark,
        restore_transaction_files(spark, warehouse),
        f"{create_scratch_folder(spark, 'report')}/text",
    )


def read_transactions_lenient(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read each non-blank CSV data line as seven string columns."""
    return read_lenient(spark, restore_transaction_files(spark, warehouse))


def read_transactions_strict(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read typed transactions from the CSV files that have no malformed lines."""
    return read_strict(spark, restore_transaction_files(spark, warehouse)).transactions


def validate_transaction_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report whether each CSV file passes strict validation, and its first malformed line if any."""
    return validate_files(read_table(spark, warehouse, "txn_csv_lines"))


def load_transactions_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the CSV files into a typed table partitioned by month, quarantining rejected lines."""
    return _load_transactions(spark, warehouse).result()


def quarantined_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the CSV files and return the raw fields of the quarantined lines."""
    return _load_transactions(spark, warehouse).quarantine().drop("source_file")


def moving_average_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the bar files to CSV with a moving average of the close price, and read the export back."""
    return export_moving_average(
        spark,
        restore_bar_files(spark, warehouse),
        f"{create_scratch_folder(spark, 'export')}/bars",
    )


def chart_from_bar_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build candles from the bar files, indexed in file order, with captions on anomalous bars."""
    candles_df = chart_bar_files(
        spark,
        restore_bar_files(spark, warehouse),
        create_scratch_folder(spark, "chart"),
    ).candles
    y_cols = ("open_y", "high_y", "low_y", "close_y")
    return candles_df.select(
        "symbol",
        "bar_index",
        "bar_time",
        *y_cols,
        "volume_share",
        "direction",
        "caption",
    )


def read_bars_inferred(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the bar files' non-blank data lines by header name, setting unparseable values to null."""
    return conform_to_bar_schema(
        read_inferred(spark, restore_bar_files(spark, warehouse)).lines
    ).drop("line_id")


def read_bars_typed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the bar lines that populate every schema field, and persist and report the rejected ones."""
    return load_complete_bars(
        spark,
        restore_bar_files(spark, warehouse),
        f"{create_scratch_folder(spark, 'rejected')}/lines",
    )


def rejected_bar_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the bar lines that fail schema validation, with the names of their missing fields."""
    return read_typed(spark, restore_bar_files(spark, warehouse)).rejected.drop("file")


def write_csv_overwrite(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the bar feed to headerless CSV and read it back."""
    bars_df = read_table(spark, warehouse, "price_bars")
    export_dir = f"{create_scratch_folder(spark, 'export')}/bars"
    export_csv(bars_df, export_dir)
    return read_export(spark, export_dir, bars_df.schema)


def _load_transactions(spark: SparkSession, warehouse: str) -> TransactionLoader:
    loader = TransactionLoader(spark, create_scratch_folder(spark, "transactions"))
    loader.load(restore_transaction_files(spark, warehouse))
    return loader
