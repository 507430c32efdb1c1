"""Runs anomaly detection incrementally by load date, scoring each day using only the data available by then."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments
from ledgersift.operators.joins import join_groups
from ledgersift.operators.running import with_cumulative_moments
from ledgersift.sources.store import Batch, Store, Table
from ledgersift.transactions.cleaning import with_valid_amounts
from ledgersift.transactions.detector import ACCOUNT_KEY, SAMPLE_DETECTOR, Detector
from ledgersift.transactions.stored_baselines import BASELINES
from ledgersift.workspace import materialize

ANOMALIES_TABLE = Table(
    "anomalies",
    "row_id bigint, load_date date, account_id string, amount double, baseline_count bigint, zscore double, "
    "anomaly_types array<string>",
    partition_by=("load_date",),
)


class DailyDetectionJob:
    """Maintains account baselines and daily anomalies. A run may cover any number of days."""

    def __init__(
        self, spark: SparkSession, folder: str, detector: Detector = SAMPLE_DETECTOR
    ) -> None:
        self.store = Store(spark, folder)
        self.detector = detector

    def finished_through(self) -> date | None:
        """Return the high-water mark: the latest load date processed by a completed run."""
        return max(map(date.fromisoformat, self.store.batch_ids()), default=None)

    def run(self, raw_df: DataFrame, through: date) -> None:
        """Read and process only the load dates after the high-water mark, up to and including `through`.

        The mark only advances to the latest load date found, so a later run picks up subsequent days once they arrive.
        """
        high_water_mark = self.finished_through()
        if high_water_mark and through <= high_water_mark:
            return
        pending_df = raw_df.where(F.col("load_date") <= through)
        if high_water_mark:
            pending_df = pending_df.where(F.col("load_date") > high_water_mark)
        if max_load_date := pending_df.agg(F.max("load_date")).first()[0]:
            self.store.apply(
                max_load_date.isoformat(),
                lambda batch: self._process(with_valid_amounts(pending_df), batch),
            )

    def anomalies(self) -> DataFrame:
        """Return the anomalies for all processed load dates."""
        return self.store.read(ANOMALIES_TABLE)

    def _process(self, df: DataFrame, batch: Batch) -> None:
        daily_moments = df.groupBy("account_id", "load_date").agg(
            *Moments.of("amount").aliased("day")
        )
        # The stored baseline is added as a row with a null load date, so it sorts first.
        stored_baselines = self.store.read(BASELINES).select(
            "account_id", *Moments.named("baseline").aliased("day")
        )
        history = daily_moments.unionByName(stored_baselines, allowMissingColumns=True)
        # One row per account and day, so the number of days bounds the size of each window partition.
        account_window = Window.partitionBy("account_id").orderBy("load_date")
        baselines = materialize(
            with_cumulative_moments(
                history, Moments.named("day"), account_window, "baseline"
            )
            .withColumn("is_last", F.lead("load_date").over(account_window).isNull())
            .where(F.col("load_date").isNotNull())
            .select(
                "account_id",
                "load_date",
                "day_count",
                "is_last",
                *Moments.names("baseline"),
            )
        )
        scored_df = self.detector.with_zscore(
            join_groups(df, baselines, [*ACCOUNT_KEY, "load_date"], "day_count")
        )
        batch.append(ANOMALIES_TABLE, self.detector.judge(scored_df))
        batch.upsert(BASELINES, baselines.where("is_last"))
