"""Persisted account baselines, updated incrementally with each batch."""

from pyspark.sql import DataFrame

from ledgersift.functions.moments import Moments
from ledgersift.operators.joins import null_safe_join
from ledgersift.sources.store import Batch, Table
from ledgersift.transactions.detector import ACCOUNT_KEY
from ledgersift.workspace import materialize

BASELINES = Table(
    "baselines",
    f"account_id string, {Moments.schema('baseline')}",
    key=ACCOUNT_KEY,
    sorted_by=ACCOUNT_KEY,
)


def update_baselines(batch: Batch, transactions: DataFrame) -> DataFrame:
    """Merge `transactions` into the stored baselines and upsert the result.

    Returns the previous (`stored`), incoming (`added`) and merged (`baseline`) moments for each affected account.
    """
    added = materialize(
        transactions.groupBy("account_id").agg(*Moments.of("amount").aliased("added"))
    )
    stored = batch.store.read_around(BASELINES, added, ACCOUNT_KEY).select(
        "account_id", *Moments.named("baseline").aliased("stored")
    )
    merged = Moments.named("stored").merge(Moments.named("added"))
    updated_baselines = materialize(
        null_safe_join(added, stored, ACCOUNT_KEY, "left").select(
            "*", *merged.aliased("baseline")
        )
    )
    batch.upsert(BASELINES, updated_baselines)
    return updated_baselines
