"""Transaction anomaly detection using a per-account z-score rule and a fixed amount threshold."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.formatting import format_amount
from ledgersift.functions.moments import Moments
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.joins import join_groups
from ledgersift.operators.rules import (
    ROUNDING_TOLERANCE,
    TIE_MARGIN,
    Rule,
    apply_rules,
    exceeds,
)
from ledgersift.sources.tables import TRANSACTION_FIELDS

ACCOUNT_KEY = ("account_id",)

# Default threshold, label and reason template for each rule.
Z_THRESHOLD = 3.0
AMOUNT_THRESHOLD = 50_000.0
ZSCORE_LABEL = "Z-Score Anomaly"
HIGH_AMOUNT_LABEL = "High Amount"
ZSCORE_REASON_TEMPLATE = "Transaction amount %s (z-score: %s) is unusual."
HIGH_AMOUNT_REASON_TEMPLATE = "Transaction amount %s exceeds threshold."

# Each row is included in its own baseline, so z-scores in smaller groups cannot exceed 3.
MIN_FLAGGABLE_GROUP_SIZE = 11


@dataclass(frozen=True)
class Detector:
    """Scores each `amount` against all amounts in its group, including itself and later rows.

    By default the z-score is absolute and uses the sample standard deviation. With `population` it is
    signed and uses the population standard deviation, which flags slightly more rows.
    Null keys are grouped like any other value.
    """

    z_limit: float = Z_THRESHOLD
    amount_limit: float = AMOUNT_THRESHOLD
    population: bool = False
    keys: tuple[str, ...] = ACCOUNT_KEY

    def baselines(self, transactions: DataFrame) -> DataFrame:
        """Compute the `baseline` moments of `amount`, one row per group."""
        return transactions.groupBy(*self.keys).agg(
            *Moments.of("amount").aliased("baseline")
        )

    def score(self, transactions: DataFrame, where: Column | None = None) -> DataFrame:
        """Add the group's `baseline` moments and the `zscore`. The optional `where` filter can use the baseline."""
        return self.with_zscore(
            join_groups(
                transactions,
                self.baselines(transactions),
                self.keys,
                "baseline_count",
                where,
            )
        )

    def with_zscore(self, df: DataFrame) -> DataFrame:
        """Add `zscore` to a DataFrame that already has the `baseline` moments."""
        return with_columns_no_pushdown(df, {"zscore": self.zscore()})

    def zscore(self) -> Column:
        """Return the z-score against the `baseline` moments: 0 for zero variance, null for a missing baseline."""
        baseline = Moments.named("baseline")
        signed_zscore = baseline.zscore(F.col("amount"), self.population)
        return F.coalesce(
            signed_zscore if self.population else F.abs(signed_zscore),
            F.when(baseline.count > 0, 0.0),
        )

    def is_unusual(self, zscore: Column) -> Column:
        """Return whether the absolute z-score exceeds `z_limit`."""
        return exceeds(
            F.abs(zscore),
            self.z_limit,
            TIE_MARGIN if self.population else ROUNDING_TOLERANCE,
        )

    def fires(self) -> Column:
        """Return whether a row triggers either rule. Requires the `baseline` moments."""
        return self.is_unusual(self.zscore()) | (F.col("amount") > self.amount_limit)

    def zscore_rule(self) -> Rule:
        """Build the rule that flags rows whose absolute `zscore` exceeds `z_limit`."""
        zscore = F.col("zscore")
        # Signed scores are rounded half-up; absolute scores are rounded half-even and use thousands separators.
        formatted_zscore = (
            F.format_string("%.2f", zscore)
            if self.population
            else F.format_number(zscore, 2)
        )
        reason = F.format_string(
            ZSCORE_REASON_TEMPLATE, format_amount(F.col("amount")), formatted_zscore
        )
        return Rule(ZSCORE_LABEL, self.is_unusual(zscore), reason)

    def amount_rule(self) -> Rule:
        """Build the rule that flags an `amount` above `amount_limit`. Large refunds are negative and not flagged."""
        amount = F.col("amount")
        reason = F.format_string(HIGH_AMOUNT_REASON_TEMPLATE, format_amount(amount))
        return Rule(HIGH_AMOUNT_LABEL, amount > self.amount_limit, reason)

    def flag(self, transactions: DataFrame) -> DataFrame:
        """Score every row and add `is_zscore_anomaly`, `is_amount_anomaly` and `is_anomaly`."""
        is_outlier = self.zscore_rule().fires
        is_high_amount = self.amount_rule().fires
        flags = {
            "is_zscore_anomaly": is_outlier,
            "is_amount_anomaly": is_high_amount,
            "is_anomaly": is_outlier | is_high_amount,
        }
        return self.score(transactions).withColumns(flags)

    def judge(self, scored_df: DataFrame) -> DataFrame:
        """Return the anomalous rows with `anomaly_types` and `reason` added. Requires `amount` and `zscore`."""
        return apply_rules(scored_df, [self.zscore_rule(), self.amount_rule()])

    def detect(self, transactions: DataFrame) -> DataFrame:
        """Run `score` and then `judge`, filtering out the normal rows of skewed groups before any shuffle."""
        return self.judge(self.score(transactions, where=self.fires()))


SAMPLE_DETECTOR = Detector()
POPULATION_DETECTOR = Detector(population=True)


def to_flat_records(anomalies: DataFrame) -> DataFrame:
    """Select the seven transaction fields, `anomaly_types` and `reason` as top-level columns."""
    return anomalies.select(*TRANSACTION_FIELDS, "anomaly_types", "reason")


def to_nested_records(anomalies: DataFrame) -> DataFrame:
    """Nest the transaction fields in a `data` struct, alongside `anomaly_types` and `reason`."""
    return anomalies.select(
        F.struct(*TRANSACTION_FIELDS).alias("data"), "anomaly_types", "reason"
    )
