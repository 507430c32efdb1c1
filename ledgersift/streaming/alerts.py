"""Streaming anomaly detection on raw transactions, from stateless rules to continuously updated baselines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments
from ledgersift.functions.parsing import is_finite
from ledgersift.operators.joins import join_groups, count_and_join_groups
from ledgersift.operators.pruning import build_pruning_filter
from ledgersift.operators.rules import apply_rules
from ledgersift.operators.series import Series
from ledgersift.operators.sieve import slot
from ledgersift.sources.store import Batch, Table
from ledgersift.sources.tables import PARSED_AMOUNT_TRANSACTION_SCHEMA
from ledgersift.sources.transaction_files import parse_lenient
from ledgersift.streaming.job import StreamJob
from ledgersift.transactions.cleaning import with_valid_amounts
from ledgersift.transactions.detector import (
    ACCOUNT_KEY,
    AMOUNT_THRESHOLD,
    Z_THRESHOLD,
    Detector,
)
from ledgersift.transactions.stored_baselines import BASELINES, update_baselines
from ledgersift.workspace import materialize

_AMOUNT_SCHEMA = "row_id bigint, account_id string, amount double"
_SCORE_SCHEMA = "zscore double, anomaly_types array<string>"

# Amounts within this fraction of the z-score threshold cannot trigger the rule, even with rounding error.
_SAFETY_FACTOR = 0.999


class AlertJob(StreamJob):
    """Base streaming job that checks each account's valid amounts against z-score and amount thresholds."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        z_limit: float = Z_THRESHOLD,
        amount_limit: float = AMOUNT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.detector = Detector(z_limit, amount_limit)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_valid_amounts(stream.select("row_id", "account_id", "amount"))


class HighAmountAlerts(AlertJob):
    """Stateless job that raises high-amount alerts on the lines from `stream_files`."""

    output = Table(
        "alerts",
        f"{PARSED_AMOUNT_TRANSACTION_SCHEMA}, anomaly_types array<string>, reason string",
    )
    caches_batch = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, df: DataFrame, batch: Batch) -> None:
        batch.append(
            self.output,
            apply_rules(
                with_valid_amounts(parse_lenient(df)), [self.detector.amount_rule()]
            ),
        )


class FixedBaselineAlerts(AlertJob):
    """Scores incoming rows against precomputed baselines. Unknown accounts are not scored."""

    output = Table("alerts", f"{_AMOUNT_SCHEMA}, {_SCORE_SCHEMA}")

    def learn(self, history: DataFrame) -> None:
        """Compute and store baselines from raw `history`, unless they are already stored."""
        baselines = self.detector.baselines(with_valid_amounts(history))
        self.store.apply("history", lambda batch: batch.upsert(BASELINES, baselines))

    def process(self, df: DataFrame, batch: Batch) -> None:
        baselines = self.store.read_matching(BASELINES, df, ACCOUNT_KEY)
        scored = self.detector.with_zscore(
            count_and_join_groups(df, baselines, ACCOUNT_KEY)
        )
        batch.append(self.output, self.detector.judge(scored))


class RunningBaselineAlerts(AlertJob):
    """Scores each row against all earlier rows for its account. Batches must arrive in `row_id` order.

    The state is one row of moments per account, and each batch is scored using distributed running sums.
    A per-key state function would instead send all rows of a skewed account through a single task.
    """

    output = Table(
        "alerts", f"{_AMOUNT_SCHEMA}, baseline_count bigint, {_SCORE_SCHEMA}"
    )
    min_baseline_rows = 10

    def process(self, df: DataFrame, batch: Batch) -> None:
        stored = update_baselines(batch, df).select(
            "account_id", "added_count", *Moments.names("stored")
        )
        with_moments = (
            Series.of(df, ACCOUNT_KEY, ["row_id"])
            .with_earlier_moments("batch", "amount")
            .to_frame()
        )
        prior_moments = Moments.named("stored").merge(Moments.named("batch"))
        with_baseline = join_groups(
            with_moments, stored, ACCOUNT_KEY, "added_count"
        ).select(*df.columns, *prior_moments.aliased("baseline"))

        baseline = Moments.named("baseline")
        zscore = F.when(
            baseline.count >= self.min_baseline_rows,
            F.abs(baseline.zscore(F.col("amount"))),
        )
        batch.append(
            self.output, self.detector.judge(with_baseline.withColumn("zscore", zscore))
        )


class LiveAnomalyTable(AlertJob):
    """Maintains a table that exactly matches the batch detector's output over all rows received so far.

    A batch updates the baselines of its accounts, so it can add, update or retract alerts on their earlier rows.
    History files are sorted by account and amount, so only those accounts' extreme amounts are reread.
    """

    output = Table(
        "anomalies",
        f"{_AMOUNT_SCHEMA}, {_SCORE_SCHEMA}",
        key=(*ACCOUNT_KEY, "row_id"),
        sorted_by=ACCOUNT_KEY,
    )
    history = Table(
        "history",
        _AMOUNT_SCHEMA,
        sorted_by=(*ACCOUNT_KEY, "amount"),
        sorts_each_file=True,
    )

    def process(self, df: DataFrame, batch: Batch) -> None:
        baselines = update_baselines(batch, df).select(
            "account_id", *Moments.names("baseline")
        )
        batch.append(self.history, df)
        candidates = materialize(self._suspects(df, baselines))

        is_affected = F.col("baseline_count").isNotNull()
        flagged = count_and_join_groups(
            candidates,
            baselines,
            ACCOUNT_KEY,
            where=is_affected & self.detector.fires(),
        )
        current = materialize(
            self.detector.judge(self.detector.with_zscore(flagged)).select(
                *self.output.columns
            )
        )
        previous = count_and_join_groups(
            self.store.read_around(self.output, baselines, ACCOUNT_KEY),
            baselines,
            ACCOUNT_KEY,
            is_affected,
        )
        batch.upsert(
            self.output, current, removed=previous.join(current, "row_id", "left_anti")
        )

    def _suspects(self, df: DataFrame, baselines: DataFrame) -> DataFrame:
        """Return candidate anomalies among the historical and new rows of the accounts in `baselines`.

        The result is a superset of the rows outside a conservative normal range for their account.
        The bounds are broadcast to avoid shuffling rows, and accounts in the same hash bucket use the
        intersection of their ranges.
        """
        baseline = Moments.named("baseline")
        half_width = _SAFETY_FACTOR * self.detector.z_limit * baseline.deviation()
        has_bounds = baseline.varies & is_finite(baseline.mean + half_width)
        lower = F.when(has_bounds, baseline.mean - half_width).otherwise(-math.inf)
        upper = F.least(
            F.when(has_bounds, baseline.mean + half_width),
            F.lit(float(self.detector.amount_limit)),
        )
        bound_cols = {
            "floor": F.when(baseline.low <= lower, lower),
            "ceiling": F.when(baseline.high >= upper, upper),
        }
        bounds = baselines.withColumns(bound_cols).dropna(
            how="all", subset=list(bound_cols)
        )

        if self.store.live_folders(self.history.name):
            lower_filter = build_pruning_filter(
                bounds.dropna(subset="floor"),
                ACCOUNT_KEY,
                {"amount": (None, F.col("floor"))},
            )
            upper_filter = build_pruning_filter(
                bounds.dropna(subset="ceiling"),
                ACCOUNT_KEY,
                {"amount": (F.col("ceiling"), None)},
            )
            df = (
                self.store.read(self.history)
                .where(lower_filter | upper_filter)
                .union(df)
            )
        bucket_bounds = bounds.groupBy(slot(ACCOUNT_KEY).alias("slot")).agg(
            F.max("floor").alias("floor"), F.min("ceiling").alias("ceiling")
        )
        is_outside = (F.col("amount") <= F.col("floor")) | (
            F.col("amount") >= F.col("ceiling")
        )
        return df.join(
            F.broadcast(bucket_bounds),
            (slot(ACCOUNT_KEY) == F.col("slot")) & is_outside,
            "left_semi",
        )
