"""Predicts a transaction's expected amount from its type, account and merchant."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import count_and_join_groups
from ledgersift.workspace import materialize

# Fields in fitting order, each with the pseudo-count that shrinks its effects towards 0.
SHRINKAGE = {"transaction_type": 10, "account_id": 1, "merchant": 10}


@dataclass(frozen=True)
class ExpectedAmountModel:
    """Models ln(amount) as a global mean plus one effect per field. Effects are DataFrames and are never collected."""

    mean: float
    effects: dict[str, DataFrame]

    @classmethod
    def train(
        cls, transactions: DataFrame, num_iterations: int = 1
    ) -> ExpectedAmountModel:
        """Train on positive amounts by backfitting: fit each field in turn to the residuals of the others."""
        rows = materialize(
            _with_log_amount(transactions).select("row_id", *SHRINKAGE, "log_amount")
        )
        model = cls(rows.agg(F.round(F.avg("log_amount"), 6)).first()[0] or 0.0, {})
        for field in list(SHRINKAGE) * num_iterations:
            other_effects = {
                name: effect for name, effect in model.effects.items() if name != field
            }
            # Round to whole millionths so that the sum is order-independent and the effects are deterministic.
            residual_sum = F.sum(F.rint(F.col("residual") * 1e6)) / 1e6
            effect = (
                cls(model.mean, other_effects)
                ._with_residuals(rows)
                .groupBy(field)
                .agg(
                    (residual_sum / (F.count("*") + SHRINKAGE[field])).alias("_effect")
                )
            )
            model = cls(model.mean, {**other_effects, field: materialize(effect)})
        return model

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Return the rows with a positive amount, adding `log_amount`, `expected_log` and `residual`.

        Values not seen in training have an effect of 0.
        """
        return self._with_residuals(_with_log_amount(transactions))

    def _with_residuals(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("expected_log", F.lit(self.mean))
        for field, effect in self.effects.items():
            prediction = F.col("expected_log") + F.coalesce("_effect", F.lit(0.0))
            rows = (
                count_and_join_groups(rows, effect, [field])
                .withColumn("expected_log", prediction)
                .drop("_effect")
            )
        return rows.withColumn("residual", F.col("log_amount") - F.col("expected_log"))


def _with_log_amount(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("amount") > 0).withColumn(
        "log_amount", F.log("amount")
    )
