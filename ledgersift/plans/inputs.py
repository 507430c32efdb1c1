"""Warehouse inputs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bars.cleaning import filter_complete_bars, get_price_series
from ledgersift.sources.line_archive import restore_files
from ledgersift.sources.tables import read_table
from ledgersift.transactions.cleaning import with_valid_amounts, with_valid_times
from ledgersift.workspace import create_scratch_folder


def transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the raw transactions that have a valid amount."""
    return with_valid_amounts(read_table(spark, warehouse, "raw_txns"))


def load_timestamped_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the raw transactions that have a valid amount and timestamp."""
    return with_valid_times(transactions(spark, warehouse))


def load_complete_bars(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the bars that have a timestamp and all OHLCV values."""
    return filter_complete_bars(read_table(spark, warehouse, "price_bars"))


def closes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load one valid close price per symbol and timestamp."""
    return get_price_series(read_table(spark, warehouse, "price_bars"))


def restore_transaction_files(spark: SparkSession, warehouse: str) -> str:
    """Restore the archived transaction files to a scratch directory and return its path."""
    output_dir = f"{create_scratch_folder(spark, 'files')}/transactions"
    restore_files(read_table(spark, warehouse, "txn_csv_lines"), output_dir)
    return output_dir


def restore_bar_files(spark: SparkSession, warehouse: str) -> str:
    """Restore the archived bar files to a scratch directory, one subdirectory per symbol, and return its path."""
    output_dir = f"{create_scratch_folder(spark, 'files')}/bars"
    restore_files(
        read_table(spark, warehouse, "bar_tsv_lines"), output_dir, subfolders=["symbol"]
    )
    return output_dir
