"""Transaction corrections (updates, inserts and deletes) and their effect on alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.versions import latest_per_key
from ledgersift.transactions.cleaning import select_latest_versions, with_valid_amounts
from ledgersift.transactions.detector import SAMPLE_DETECTOR, Detector
from ledgersift.workspace import materialize

CHANGE_ORDER = ("changed_at", "change_id")


def select_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each non-null `transaction_id`."""
    return latest_per_key(
        corrections.where(F.col("transaction_id").isNotNull()),
        ["transaction_id"],
        CHANGE_ORDER,
    )


def find_changed_alerts(
    raw_df: DataFrame, corrections: DataFrame, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Return transactions that are anomalous only before the corrections (`cleared`) or only after (`raised`).

    Includes transactions that were not `corrected` themselves but whose account baseline changed.
    """
    value_cols = [*detector.keys, "amount"]
    originals = select_latest_versions(raw_df).select(
        "transaction_id", F.struct(*value_cols).alias("before")
    )
    changes = select_latest_corrections(corrections).select(
        "transaction_id",
        F.when(~F.col("is_delete"), F.struct(*value_cols)).alias("new"),
        "change_id",
    )
    is_corrected = F.col("change_id").isNotNull()
    before_after_df = materialize(
        originals.join(changes, "transaction_id", "full").select(
            "transaction_id",
            is_corrected.alias("corrected"),
            "before",
            F.when(is_corrected, F.col("new"))
            .otherwise(F.col("before"))
            .alias("after"),
        )
    )

    def detect_alerts(snapshot_col: str, outcome: str) -> DataFrame:
        valid_df = with_valid_amounts(
            before_after_df.select("transaction_id", f"{snapshot_col}.*", "corrected")
        )
        return detector.detect(valid_df).select(
            "transaction_id", F.lit(outcome).alias("outcome"), *value_cols, "corrected"
        )

    all_alerts = detect_alerts("before", "cleared").union(
        detect_alerts("after", "raised")
    )
    deduplicated_df = latest_per_key(
        all_alerts, ["transaction_id"], ["outcome"], F.count("*").alias("states")
    )
    return deduplicated_df.where(F.col("states") == 1).drop("states")
