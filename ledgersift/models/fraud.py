"""Supervised fraud scoring model, trained on analyst labels.

The model is a logistic regression on piecewise-linear transforms of the features from
`build_behaviour_features`. Its log-odds are a sum of per-factor contributions, so every score can be
explained exactly.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.formatting import format_amount
from ledgersift.workspace import materialize

TRANSACTION_TYPES = ("purchase", "transfer", "withdrawal", "payment", "refund")

# Round the weights so that scores do not depend on task completion order.
_DECIMAL_PLACES = 5


@dataclass(frozen=True, eq=False)
class RiskFactor:
    """A contributor to the fraud score: its regression `terms` and an explanatory `phrase`."""

    label: str
    terms: dict[str, Column]
    phrase: Column


def build_risk_factors() -> list[RiskFactor]:
    """Build the model's risk factors as expressions over the behaviour features. Terms are never null."""
    level = F.col("level")
    offset = F.col("level_offset")
    hour = F.col("hour")
    location_rarity = F.col("location_rarity")
    transaction_count = F.col("account_rows")
    angle = hour * (math.pi / 12)
    return [
        RiskFactor(
            "Unusual Amount",
            {
                "above_usual": _ramp(offset, 0, 3),
                "below_usual": _ramp(-offset, 0, 3),
                "deviations": _ramp(F.abs("level_score"), 0, 4),
            },
            F.format_string(
                "the amount is %.2f times the account's usual", F.exp(offset)
            ),
        ),
        RiskFactor(
            "Amount Size",
            {
                "tiny": _ramp(3 - level, 0, 3),
                "large": _ramp(level, 6, 9),
                "huge": _ramp(level, 9, 12),
            },
            F.format_string(
                "amounts like %s are often fraud", format_amount(F.col("amount"))
            ),
        ),
        RiskFactor(
            "Time of Day",
            {
                "hour_sine": _null_to_zero(F.sin(angle)),
                "hour_cosine": _null_to_zero(F.cos(angle)),
                "night": _null_to_zero(hour < 6),
            },
            F.nvl2(
                hour,
                F.format_string("it was made in the hour from %02d:00", hour),
                F.lit("its time is unknown"),
            ),
        ),
        RiskFactor(
            "Location",
            {"away": location_rarity, "not_home": _ramp(location_rarity, 0, 0.4)},
            F.format_string(
                "%.0f%% of the account's transactions are made elsewhere",
                100 * location_rarity,
            ),
        ),
        RiskFactor(
            "Merchant",
            {"rare_merchant": F.col("merchant_rarity")},
            F.when(
                F.col("merchant_rarity") > 0,
                F.format_string(
                    "the account's visits to this merchant number %.0f",
                    1 / F.col("merchant_rarity"),
                ),
            ).otherwise("its merchant is unknown"),
        ),
        RiskFactor(
            "Account History",
            {"history": _ramp(F.log(transaction_count), 0, 7)},
            F.format_string("the account's transactions number %d", transaction_count),
        ),
        RiskFactor(
            "Transaction Type",
            {
                f"is_{kind}": _null_to_zero(F.col("kind") == kind)
                for kind in TRANSACTION_TYPES
            },
            F.format_string("its type is %s", F.coalesce("kind", F.lit("unknown"))),
        ),
    ]


@dataclass(frozen=True)
class FraudModel:
    """A fitted model: the log-odds of the average training row, and each term's weight and training mean."""

    intercept: float
    terms: dict[str, tuple[float, float]]

    @classmethod
    def train(cls, labelled_df: DataFrame, regularization: float = 0.01) -> FraudModel:
        """Fit to behaviour features labelled with `is_fraud`. Return a constant model if either class is missing."""
        terms = {
            name: term
            for factor in build_risk_factors()
            for name, term in factor.terms.items()
        }
        label = F.col("is_fraud").cast("double").alias("label")
        train_df = materialize(
            labelled_df.select(
                label, *(term.alias(name) for name, term in terms.items())
            )
        )
        row_count, fraud_count, *means = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1), *map(F.avg, terms)
        ).first()
        if fraud_count in (0, row_count):
            return cls(math.log((fraud_count + 1) / (row_count - fraud_count + 1)), {})

        vectors_df = train_df.select(
            "label", array_to_vector(F.array(*terms)).alias("features")
        )
        lr_model = LogisticRegression(regParam=regularization).fit(vectors_df)
        weights = lr_model.coefficients.toArray()
        return cls(
            round(lr_model.intercept + float(weights @ means), _DECIMAL_PLACES),
            {
                name: (
                    round(float(weight), _DECIMAL_PLACES),
                    round(mean, _DECIMAL_PLACES),
                )
                for name, weight, mean in zip(terms, weights, means)
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load a model written by `save`."""
        saved = json.loads(spark.read.text(path).first().value)
        return cls(
            saved["intercept"],
            {name: tuple(params) for name, params in saved["terms"].items()},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single line of JSON."""
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        ).write.text(path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a `fraud_score` between 0 and 1 to the behaviour features."""
        log_odds = sum(map(self._effect, build_risk_factors()), F.lit(self.intercept))
        return features_df.withColumn("fraud_score", 1 / (1 + F.exp(-log_odds)))

    def explain(self, scored_df: DataFrame, max_factors: int = 3) -> DataFrame:
        """Add `anomaly_types` and `reason` columns listing the factors that increase each score the most."""
        effects = [
            F.struct(
                self._effect(factor).alias("effect"),
                F.lit(factor.label).alias("label"),
                factor.phrase.alias("phrase"),
            )
            for factor in build_risk_factors()
        ]
        positive_effects = F.filter(
            F.sort_array(F.array(*effects), asc=False),
            lambda factor: factor["effect"] > 0,
        )
        clauses = F.transform(
            "_leading",
            lambda factor: F.format_string(
                "%s (odds x%.1f)", factor["phrase"], F.exp(factor["effect"])
            ),
        )
        explanation = F.when(
            F.size("_leading") > 0, F.array_join(clauses, "; ")
        ).otherwise("no factor stands out")
        return (
            scored_df.withColumn("_leading", F.slice(positive_effects, 1, max_factors))
            .withColumn("anomaly_types", F.col("_leading.label"))
            .withColumn(
                "reason",
                F.format_string("Fraud score %.2f: %s.", "fraud_score", explanation),
            )
            .drop("_leading")
        )

    def _effect(self, factor: RiskFactor) -> Column:
        """Return a factor's contribution to the log-odds, relative to the average training row."""
        fitted_terms = [
            (term, *self.terms[name])
            for name, term in factor.terms.items()
            if name in self.terms
        ]
        return sum(
            (weight * (term - mean) for term, weight, mean in fitted_terms), F.lit(0.0)
        )


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing scores with labels. ROC AUC is None unless both classes are present."""

    labelled: int
    frauds: int
    roc_area: float | None


def evaluate_scores(
    scored_df: DataFrame, score_col: str = "fraud_score"
) -> EvaluationMetrics:
    """Compute `EvaluationMetrics` for `score_col` against the `is_fraud` labels."""
    predictions_df = materialize(
        scored_df.select(score_col, F.col("is_fraud").cast("double").alias("label"))
    )
    row_count, fraud_count = predictions_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    return EvaluationMetrics(
        row_count,
        fraud_count,
        evaluator.evaluate(predictions_df) if 0 < fraud_count < row_count else None,
    )


def _ramp(value: Column, start: float, end: float) -> Column:
    """Clip `value` to [`start`, `end`] and subtract `start`, so extreme values cannot dominate a score."""
    return F.least(F.greatest(value, F.lit(float(start))), F.lit(float(end))) - start


def _null_to_zero(value: Column) -> Column:
    return F.coalesce(value.cast("double"), F.lit(0.0))
