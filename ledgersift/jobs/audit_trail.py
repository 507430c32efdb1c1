"""Version history of every transaction with validity periods (SCD Type 2), to show what a past alert was based on."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.series import Series
from ledgersift.operators.sieve import bloom_semi_join
from ledgersift.sources.store import Batch, Store, Table
from ledgersift.transactions.cleaning import select_latest_stored_versions
from ledgersift.workspace import materialize

VERSIONS_TABLE = Table(
    "versions",
    "transaction_id string, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, change_id bigint, "
    "is_delete boolean, txn_time string, account_id string, amount string, merchant string, transaction_type string, "
    "txn_location string",
    key=("transaction_id", "change_id"),
    sorted_by=("transaction_id",),
)

_INITIAL_BATCH = "start"


class AuditTrail:
    """Maintains transaction history. The result is independent of the arrival order and batching of corrections."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = Store(spark, folder)

    def start(self, raw_df: DataFrame) -> None:
        """Store the latest delivered row of each transaction as version 1. Does nothing if already initialized."""
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        initial_columns = {
            "version_no": F.lit(1),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "change_id": F.lit(None).cast("bigint"),
            "is_delete": F.lit(False),
        }
        self.store.apply(
            _INITIAL_BATCH,
            lambda batch: batch.upsert(
                VERSIONS_TABLE,
                select_latest_stored_versions(raw_df).withColumns(initial_columns),
            ),
        )

    def add(self, corrections: DataFrame, batch_id: str) -> None:
        """Merge new corrections into the version history. Only new or changed versions are written."""
        if _INITIAL_BATCH not in self.store.batch_ids():
            raise RuntimeError("Start the audit trail before adding corrections to it.")
        self.store.apply(
            batch_id,
            lambda batch: self._process(
                corrections.dropna(subset="transaction_id"), batch
            ),
        )

    def versions(self) -> DataFrame:
        """Return all versions. A null `valid_from` or `valid_to` means the period is unbounded on that side."""
        return self.store.read(VERSIONS_TABLE)

    def as_of(self, time: datetime) -> DataFrame:
        """Return the version of each transaction that was valid at `time`, including tombstones."""
        as_of_time = F.lit(time.isoformat()).cast("timestamp_ntz")
        has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_time)
        return self.versions().where(
            has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of_time))
        )

    def _process(self, corrections: DataFrame, batch: Batch) -> None:
        candidates = self.store.read_around(
            VERSIONS_TABLE, corrections, ["transaction_id"]
        )
        stored_versions = materialize(
            bloom_semi_join(candidates, corrections, ["transaction_id"])
        )
        new_versions = corrections.dropDuplicates(["change_id"]).join(
            stored_versions, list(VERSIONS_TABLE.key), "left_anti"
        )
        combined_df = stored_versions.unionByName(
            new_versions.withColumnRenamed("changed_at", "valid_from"),
            allowMissingColumns=True,
        )

        # Series can only access preceding rows, so sort newest first and use lag to get the next version.
        newest_first_keys = {
            "is_delivered": F.isnull("change_id"),
            "age": (F.expr("TIMESTAMP_NTZ '1970-01-01'") - F.col("valid_from")).cast(
                "decimal(20, 6)"
            ),
            "reversed_id": F.bitwise_not("change_id"),
        }
        series = Series.of(
            materialize(combined_df.withColumns(newest_first_keys)),
            ["transaction_id"],
            list(newest_first_keys),
            1,
        )
        ranked_df = (
            series.with_position("newer", "versions")
            .with_columns({"until": series.lag("valid_from")})
            .to_frame()
        )
        version_no = (F.col("versions") - F.col("newer")).cast("int")
        valid_to = F.col("until")
        changed_df = ranked_df.where(
            ~(
                version_no.eqNullSafe(F.col("version_no"))
                & valid_to.eqNullSafe(F.col("valid_to"))
            )
        )
        batch.upsert(
            VERSIONS_TABLE,
            materialize(
                changed_df.withColumns({"version_no": version_no, "valid_to": valid_to})
            ),
        )
