"""Maintains a table of current transactions by merging a change feed of corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.sources.store import Batch, Store, Table
from ledgersift.sources.tables import SCHEMAS, TRANSACTION_FIELDS
from ledgersift.transactions.cleaning import select_latest_stored_versions
from ledgersift.transactions.corrections import CHANGE_ORDER, select_latest_corrections

# A deleted transaction is kept as a tombstone, so that an older, late-arriving correction cannot restore it.
LEDGER_TABLE = Table(
    "transactions", SCHEMAS["txn_corrections"], key=("transaction_id",)
)

_INITIAL_BATCH = "start"


class Ledger:
    """Stores one row per transaction. The result is independent of the arrival order and batching of corrections."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = Store(spark, folder)

    def start(self, raw_df: DataFrame) -> None:
        """Load the latest delivered version of each transaction. Does nothing if already initialized."""
        initial_columns = {
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "is_delete": F.lit(False),
        }
        self.store.apply(
            _INITIAL_BATCH,
            lambda batch: batch.upsert(
                LEDGER_TABLE,
                select_latest_stored_versions(raw_df).withColumns(initial_columns),
            ),
        )

    def merge(self, corrections: DataFrame, batch_id: str) -> None:
        """Upsert only the corrections that are newer than the stored version of their transaction."""
        if _INITIAL_BATCH not in self.store.batch_ids():
            raise RuntimeError("Start the ledger before merging corrections into it.")

        def upsert_corrections(batch: Batch) -> None:
            applied_changes = (
                self.store.read(LEDGER_TABLE)
                .where(F.col("change_id").isNotNull())
                .select("transaction_id", F.struct(*CHANGE_ORDER).alias("applied"))
            )
            incoming_changes = select_latest_corrections(corrections).join(
                applied_changes, "transaction_id", "left"
            )
            is_newer = F.col("applied").isNull() | (
                F.struct(*CHANGE_ORDER) > F.col("applied")
            )
            batch.upsert(LEDGER_TABLE, incoming_changes.where(is_newer))

        self.store.apply(batch_id, upsert_corrections)

    def transactions(self) -> DataFrame:
        """Return the current transactions as raw strings, each with its latest correction's `change_id`, if any."""
        return (
            self.store.read(LEDGER_TABLE)
            .where(~F.col("is_delete"))
            .select(*TRANSACTION_FIELDS, "change_id")
        )
