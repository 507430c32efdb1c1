"""Incrementally loads transaction files into a typed table, ingesting each file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.clock import month_start
from ledgersift.functions.parsing import parse_amount
from ledgersift.sources.store import Batch, Table
from ledgersift.sources.tables import RAW_TRANSACTION_SCHEMA
from ledgersift.sources.transaction_files import (
    BATCH_BYTES,
    parse_lenient,
    stream_files,
)
from ledgersift.streaming.job import StreamJob
from ledgersift.transactions.cleaning import with_parsed_times, with_valid_amounts

TRANSACTIONS_TABLE = Table(
    "transactions",
    "txn_time timestamp_ntz, transaction_id string, account_id string, amount double, merchant string, "
    "transaction_type string, txn_location string, txn_month date",
    partition_by=("txn_month",),
)
QUARANTINE_TABLE = Table("quarantine", f"{RAW_TRANSACTION_SCHEMA}, source_file string")


class TransactionLoader(StreamJob):
    """Loads rows with a valid amount into a table partitioned by month, and quarantines the rest unchanged.

    A row with an unparseable timestamp is loaded with a null time and month.
    """

    output = TRANSACTIONS_TABLE
    caches_batch = False

    def load(self, folder: str, batch_bytes: int = BATCH_BYTES) -> None:
        """Load the unprocessed files under `folder`, committing about `batch_bytes` at a time."""
        self.catch_up(stream_files(self.store.spark, folder, batch_bytes))

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, each with its source file."""
        return self.store.read(QUARANTINE_TABLE)

    def process(self, df: DataFrame, batch: Batch) -> None:
        raw_df = parse_lenient(df)
        typed_df = with_parsed_times(with_valid_amounts(raw_df))
        batch.append(
            TRANSACTIONS_TABLE,
            typed_df.withColumn("txn_month", month_start(F.col("txn_time"))),
        )
        batch.append(
            QUARANTINE_TABLE, raw_df.where(parse_amount(F.col("amount")).isNull())
        )
