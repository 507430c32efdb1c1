"""Tracks each high-amount alert until an analyst's verdict resolves it or it expires after a week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import count_and_join_groups
from ledgersift.operators.versions import earliest_per_key
from ledgersift.sources.store import Batch, Table
from ledgersift.sources.tables import SCHEMAS
from ledgersift.streaming.job import StreamJob
from ledgersift.transactions.cleaning import with_valid_amounts
from ledgersift.transactions.detector import SAMPLE_DETECTOR, Detector
from ledgersift.workspace import materialize

REVIEW_WINDOW_DAYS = 7

_ALERT_SCHEMA = "row_id bigint, load_date date, transaction_id string, account_id string, amount double"


def union_alerts_and_reviews(
    raw_df: DataFrame, reviews: DataFrame, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Union high-amount transactions and reviews into a single input stream for `AlertFollowUp`."""
    alerts = (
        with_valid_amounts(raw_df)
        .where(detector.amount_rule().fires)
        .select(*AlertFollowUp.waiting.columns)
    )
    return alerts.unionByName(reviews, allowMissingColumns=True)


class AlertFollowUp(StreamJob):
    """Matches each alert to the earliest non-null verdict in the week starting on its `load_date`.

    Ties resolve to fraud. Reviews must arrive in `reviewed_at` order, and either stream may run ahead. An outcome
    is written only after the latest review time passes the verdict or the review window, so it is final.
    """

    output = Table(
        "outcomes", f"{_ALERT_SCHEMA}, outcome string, reviewed_at timestamp_ntz"
    )
    waiting = Table("waiting", _ALERT_SCHEMA, key=("row_id",))
    verdicts = Table("verdicts", SCHEMAS["txn_reviews"], sorted_by=("transaction_id",))
    progress = Table("last_reviews", "reviewed_at timestamp_ntz")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        new_verdicts = batch_df.where(F.isnotnull("is_fraud")).select(
            *self.verdicts.columns
        )
        batch.append(self.verdicts, new_verdicts)
        batch.append(
            self.progress, batch_df.agg(F.max("reviewed_at").alias("reviewed_at"))
        )
        review_times = self.store.read(self.progress).union(
            batch_df.select("reviewed_at")
        )
        watermark = F.lit(
            review_times.agg(F.max("reviewed_at").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        has_expired = F.date_add("load_date", REVIEW_WINDOW_DAYS) <= watermark.cast(
            "date"
        )
        is_final = F.coalesce(
            (F.col("reviewed_at") < watermark) | has_expired, F.lit(False)
        )

        new_alerts = batch_df.where(F.isnotnull("row_id")).select(*self.waiting.columns)
        self._settle(new_alerts, new_verdicts, is_final, batch)

    def close(self) -> None:
        """Finalize all pending alerts using the reviews received so far. Call this once the review stream has ended."""
        empty_alerts, empty_verdicts = (
            self.store.read(table).limit(0) for table in (self.waiting, self.verdicts)
        )
        batch_id = f"close-{len(self.store.batch_ids())}"
        self.store.apply(
            batch_id,
            lambda batch: self._settle(
                empty_alerts, empty_verdicts, F.lit(True), batch
            ),
        )

    def _settle(
        self,
        new_alerts: DataFrame,
        new_verdicts: DataFrame,
        is_final: Column,
        batch: Batch,
    ) -> None:
        pending_alerts = self.store.read(self.waiting).withColumn(
            "has_waited", F.lit(True)
        )
        alerts = materialize(
            pending_alerts.union(new_alerts.withColumn("has_waited", F.lit(False)))
        )
        verdicts = (
            self.store.read_matching(self.verdicts, alerts, ["transaction_id"])
            .union(new_verdicts)
            .dropna()
        )

        # Explode each verdict over the load dates it can resolve, turning a range join into an equi-join.
        review_date = F.col("reviewed_at").cast("date")
        join_keys = ["transaction_id", "load_date"]
        candidates = verdicts.withColumn(
            "load_date",
            F.explode(
                F.sequence(F.date_sub(review_date, REVIEW_WINDOW_DAYS - 1), review_date)
            ),
        )
        first_verdicts = earliest_per_key(
            candidates.withColumn("is_cleared", ~F.col("is_fraud")),
            join_keys,
            ["reviewed_at", "is_cleared"],
        )
        outcome = (
            F.when(F.col("is_fraud"), "fraud")
            .when(F.col("is_cleared"), "cleared")
            .otherwise("overdue")
        )
        outcomes = materialize(
            count_and_join_groups(alerts, first_verdicts, join_keys).withColumn(
                "outcome", outcome
            )
        )

        finalized_df = outcomes.where(is_final)
        was_pending = F.col("has_waited")
        batch.append(self.output, finalized_df)
        batch.upsert(
            self.waiting,
            outcomes.where(~is_final & ~was_pending),
            removed=finalized_df.where(was_pending),
        )
