"""Queries that train and apply machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.jobs.fraud_scoring import FraudScoringResult, train_and_score
from ledgersift.models.expected_amount import ExpectedAmountModel
from ledgersift.models.features import build_behaviour_features
from ledgersift.models.next_close import fit_and_evaluate
from ledgersift.models.outliers import with_outlier_score
from ledgersift.models.segments import segment_accounts
from ledgersift.plans.inputs import closes, transactions
from ledgersift.sources.tables import read_table
from ledgersift.workspace import create_scratch_folder

# Rows loaded before this date form the training set; the rest form the holdout set.
HOLDOUT_START = date(2024, 5, 1)

# A transaction is flagged when fraud is more likely than not.
FLAGGING_SCORE = 0.5


def fraud_classifier(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score holdout transactions with a fraud model trained on the review labels of earlier transactions."""
    return _run_fraud_model(spark, warehouse).scored.select(
        "transaction_id", "row_id", "fraud_score"
    )


def explain_fraud_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the holdout transactions flagged by the fraud model, with their top contributing features."""
    result = _run_fraud_model(spark, warehouse)
    flagged_df = result.model.explain(
        result.scored.where(F.col("fraud_score") > FLAGGING_SCORE)
    )
    return flagged_df.select(
        "transaction_id",
        "row_id",
        "account_id",
        "amount",
        "fraud_score",
        "anomaly_types",
        "reason",
    )


def multivariate_outlier_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each transaction's multivariate outlier score from its amount, hour, merchant and location."""
    return with_outlier_score(
        build_behaviour_features(transactions(spark, warehouse))
    ).select("row_id", "account_id", "outlier_score")


def account_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster accounts into five segments by activity, typical amount and amount variability."""
    return segment_accounts(transactions(spark, warehouse))


def expected_amount_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each holdout transaction's log amount from its account, merchant and type, and return the residual."""
    txns_df = transactions(spark, warehouse)
    is_holdout = F.col("load_date") >= HOLDOUT_START
    predictions_df = ExpectedAmountModel.train(txns_df.where(~is_holdout)).predict(
        txns_df.where(is_holdout)
    )
    return predictions_df.select("row_id", "log_amount", "expected_log", "residual")


def next_close_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit a next-close model per instrument and evaluate it on later bars against a moving average baseline."""
    return fit_and_evaluate(closes(spark, warehouse))


def _run_fraud_model(spark: SparkSession, warehouse: str) -> FraudScoringResult:
    reviews_df = read_table(spark, warehouse, "txn_reviews")
    model_dir = f"{create_scratch_folder(spark, 'fraud')}/model"
    return train_and_score(
        transactions(spark, warehouse), reviews_df, HOLDOUT_START, model_dir
    )
