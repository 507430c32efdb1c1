"""Trains the fraud model on earlier load dates and scores the later ones."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.models.features import build_behaviour_features
from ledgersift.models.fraud import FraudModel, EvaluationMetrics, evaluate_scores
from ledgersift.operators.sieve import split_by_bloom_filter, bloom_filter_unless
from ledgersift.transactions.cleaning import select_latest_stored_versions
from ledgersift.transactions.evaluation import verdicts
from ledgersift.workspace import materialize


@dataclass(frozen=True)
class FraudScoringResult:
    """The saved `model`, the `scored` rows, and evaluation metrics (`quality`) on the labelled subset of those rows."""

    model: FraudModel
    scored: DataFrame
    quality: EvaluationMetrics


def train_and_score(
    transactions: DataFrame, reviews: DataFrame, score_from: date, model_folder: str
) -> FraudScoringResult:
    """Train on transactions loaded before `score_from`, and score the rest with the saved model.

    Labels on the scored transactions are used only for evaluation, and the resulting metrics are printed.
    """
    spark = transactions.sparkSession
    is_holdout = F.col("load_date") >= score_from
    labels = materialize(verdicts(reviews))

    def select_required_rows(df: DataFrame) -> DataFrame:
        # A row with a `row_id` below every holdout row cannot supersede one, so it is only needed if it has a label.
        [min_holdout_row_id] = df.where(is_holdout).agg(F.min("row_id")).first()
        versions = bloom_filter_unless(
            is_holdout | (F.col("row_id") >= min_holdout_row_id),
            df,
            labels,
            ["transaction_id"],
        )
        return bloom_filter_unless(
            is_holdout,
            select_latest_stored_versions(versions),
            labels,
            ["transaction_id"],
        )

    features = materialize(
        build_behaviour_features(transactions, select_required_rows), compact=True
    )
    candidates, _ = split_by_bloom_filter(features, labels, ["transaction_id"])
    labelled_df = materialize(candidates.join(labels, "transaction_id"), compact=True)

    FraudModel.train(labelled_df.where(~is_holdout)).save(spark, model_folder)
    model = FraudModel.load(spark, model_folder)

    metrics = evaluate_scores(model.score(labelled_df.where(is_holdout)))
    auc_text = "undefined" if metrics.roc_area is None else f"{metrics.roc_area:.3f}"
    print(
        f"Held-out verdicts: {metrics.labelled}, frauds: {metrics.frauds}, area under the ROC curve: {auc_text}"
    )
    return FraudScoringResult(model, model.score(features.where(is_holdout)), metrics)
