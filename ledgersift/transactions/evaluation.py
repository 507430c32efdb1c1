"""Rule evaluation metrics and threshold tuning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import join_groups
from ledgersift.operators.rules import ROUNDING_TOLERANCE, TIE_MARGIN, exceeds
from ledgersift.operators.versions import latest_per_key
from ledgersift.transactions.cleaning import select_latest_versions
from ledgersift.transactions.detector import (
    POPULATION_DETECTOR,
    SAMPLE_DETECTOR,
    Detector,
)

SWEEP_Z_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)
SWEEP_AMOUNT_THRESHOLDS = (10_000, 25_000, 50_000, 100_000, 250_000)
TUNING_Z_THRESHOLDS = tuple(quarters / 4 for quarters in range(4, 25))
TUNING_AMOUNT_THRESHOLDS = tuple(range(5_000, 100_001, 5_000))


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_fraud` label for each transaction. Ties resolve to fraud."""
    completed_reviews = reviews.where(F.col("is_fraud").isNotNull())
    return latest_per_key(
        completed_reviews, ["transaction_id"], ["reviewed_at", "is_fraud"]
    ).select("transaction_id", "is_fraud")


def labelled(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join the latest version of each transaction to its `is_fraud` label, dropping unlabelled transactions."""
    return select_latest_versions(transactions).join(
        verdicts(reviews), "transaction_id"
    )


def compare_variants(transactions: DataFrame) -> DataFrame:
    """Return rows flagged by the population z-score rule, and whether the stricter sample rule also flags them."""
    population_zscore = POPULATION_DETECTOR.zscore()
    return SAMPLE_DETECTOR.score(
        transactions, where=POPULATION_DETECTOR.is_unusual(population_zscore)
    ).select(
        "row_id",
        "account_id",
        "amount",
        F.col("zscore").alias("sample_zscore"),
        population_zscore.alias("population_zscore"),
        exceeds(F.col("zscore"), SAMPLE_DETECTOR.z_limit, TIE_MARGIN).alias(
            "variants_agree"
        ),
        SAMPLE_DETECTOR.amount_rule().fires.alias("is_high_amount"),
    )


def sweep_thresholds(
    transactions: DataFrame,
    z_thresholds: Sequence[float] = SWEEP_Z_THRESHOLDS,
    amount_thresholds: Sequence[int] = SWEEP_AMOUNT_THRESHOLDS,
) -> DataFrame:
    """Count the rows flagged by each rule and the accounts affected, for each pair of thresholds."""
    z_hit, amount_hit = _build_rule_conditions()
    bucket_counts = (
        _with_exceeded_thresholds(
            SAMPLE_DETECTOR.score(transactions),
            z_thresholds,
            amount_thresholds,
            TIE_MARGIN,
        )
        .where(F.col("z_passed").isNotNull() | F.col("amount_passed").isNotNull())
        .groupBy("account_id", "z_passed", "amount_passed")
        .agg(F.count("*").alias("rows"))
    )
    hit_conditions = {
        "zscore_hits": z_hit,
        "amount_hits": amount_hit,
        "anomalies": z_hit | amount_hit,
    }
    per_account = (
        _explode_threshold_grid(bucket_counts, z_thresholds, amount_thresholds)
        .where(z_hit | amount_hit)
        .groupBy("z_limit", "amount_limit", "account_id")
        .agg(
            *(
                F.sum(F.when(hit, F.col("rows"))).alias(name)
                for name, hit in hit_conditions.items()
            )
        )
    )
    # Add a placeholder row per threshold pair so that pairs with no hits still appear in the result.
    threshold_grid = _explode_threshold_grid(
        transactions.sparkSession.range(1, numPartitions=1).select(),
        z_thresholds,
        amount_thresholds,
    )
    return (
        per_account.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("z_limit", "amount_limit")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in hit_conditions),
            F.count("anomalies").alias("accounts"),
        )
    )


def compute_precision_recall(
    transactions: DataFrame, reviews: DataFrame, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Compute precision and recall on labelled transactions for each rule and for their OR and AND combinations."""
    z_hit = detector.zscore_rule().fires
    amount_hit = detector.amount_rule().fires
    is_fraud = F.col("is_fraud")
    rules = {
        "zscore": z_hit,
        "amount": amount_hit,
        "either": z_hit | amount_hit,
        "both": z_hit & amount_hit,
    }
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(hit).alias("flagged"),
            F.count_if(hit & is_fraud).alias("caught"),
            F.count_if(~hit & is_fraud).alias("missed"),
        )
        for name, hit in rules.items()
    ]
    scored = _score_labelled_transactions(transactions, reviews, detector)
    per_rule = scored.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )
    return per_rule.withColumns(
        {
            "precision_rate": F.try_divide("caught", "flagged"),
            "recall_rate": F.try_divide("caught", F.col("caught") + F.col("missed")),
        }
    )


def find_best_thresholds(
    transactions: DataFrame,
    reviews: DataFrame,
    z_thresholds: Sequence[float] = TUNING_Z_THRESHOLDS,
    amount_thresholds: Sequence[int] = TUNING_AMOUNT_THRESHOLDS,
) -> DataFrame:
    """Grid search for the thresholds with the best F1 per transaction type with known fraud. Higher ones win ties."""
    bucket_counts = (
        _with_exceeded_thresholds(
            _score_labelled_transactions(transactions, reviews, SAMPLE_DETECTOR),
            z_thresholds,
            amount_thresholds,
        )
        .groupBy("transaction_type", "z_passed", "amount_passed")
        .agg(F.count("*").alias("rows"), F.count_if("is_fraud").alias("frauds"))
    )
    z_hit, amount_hit = _build_rule_conditions()
    predicted_positives, true_positives = (
        F.sum(F.when(z_hit | amount_hit, F.col(name)).otherwise(0))
        for name in ("rows", "frauds")
    )
    candidates = (
        _explode_threshold_grid(bucket_counts, z_thresholds, amount_thresholds)
        .groupBy("transaction_type", "z_limit", "amount_limit")
        .agg(
            F.when(
                F.sum("frauds") > 0,
                2 * true_positives / (predicted_positives + F.sum("frauds")),
            ).alias("f1")
        )
        .where(F.col("f1").isNotNull())
    )
    return latest_per_key(
        candidates, ["transaction_type"], ["f1", "z_limit", "amount_limit"]
    )


def _score_labelled_transactions(
    transactions: DataFrame, reviews: DataFrame, detector: Detector
) -> DataFrame:
    """Add `zscore` to the labelled transactions only, using baselines computed from all transactions."""
    labelled_transactions = labelled(transactions, reviews)
    return detector.with_zscore(
        join_groups(
            labelled_transactions,
            detector.baselines(transactions),
            detector.keys,
            "baseline_count",
        )
    )


def _with_exceeded_thresholds(
    scored: DataFrame,
    z_thresholds: Sequence[float],
    amount_thresholds: Sequence[int],
    margin: float = ROUNDING_TOLERANCE,
) -> DataFrame:
    """Add the highest z-score and amount thresholds each row exceeds, so rows can be pre-aggregated by them."""
    zscore, amount = F.col("zscore"), F.col("amount")
    max_z_exceeded = F.coalesce(
        *(
            F.when(exceeds(zscore, threshold, margin), threshold)
            for threshold in sorted(z_thresholds, reverse=True)
        )
    )
    max_amount_exceeded = F.coalesce(
        *(
            F.when(amount > threshold, threshold)
            for threshold in sorted(amount_thresholds, reverse=True)
        )
    )
    return scored.withColumns(
        {"z_passed": max_z_exceeded, "amount_passed": max_amount_exceeded}
    )


def _explode_threshold_grid(
    df: DataFrame, z_thresholds: Sequence[float], amount_thresholds: Sequence[int]
) -> DataFrame:
    with_z = df.withColumn(
        "z_limit", F.explode(F.lit([float(threshold) for threshold in z_thresholds]))
    )
    return with_z.withColumn("amount_limit", F.explode(F.lit(list(amount_thresholds))))


def _build_rule_conditions() -> tuple[Column, Column]:
    return F.col("z_passed") >= F.col("z_limit"), F.col("amount_passed") >= F.col(
        "amount_limit"
    )
