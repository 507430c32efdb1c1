"""Tests for ML jobs: holdout accuracy, determinism, and handling of missing or unseen values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.jobs.fraud_scoring import train_and_score
from ledgersift.models.expected_amount import ExpectedAmountModel
from ledgersift.models.features import build_behaviour_features
from ledgersift.models.fraud import FraudModel, build_risk_factors
from ledgersift.models.outliers import with_outlier_score
from ledgersift.models.segments import segment_accounts
from ledgersift.plans import learning
from ledgersift.plans.inputs import transactions
from ledgersift.plans.inputs_sql import FLAGGED, TRANSACTIONS, select_latest_versions
from ledgersift.sources.tables import SCHEMAS, read_table
from ledgersift.transactions.cleaning import with_valid_amounts
from tests.comparing import assert_same_rows, roc_area, collect_rows, run_sql
from tests.made_up import amounts, frame

HOLDOUT_PREDICATE = f"load_date >= DATE '{learning.HOLDOUT_START}'"


def _labels_by_row(warehouse):
    statement = """
        SELECT row_id, arg_max(is_fraud, (reviewed_at, is_fraud))
        FROM raw_txns JOIN txn_reviews USING (transaction_id) WHERE is_fraud IS NOT NULL GROUP BY row_id"""
    return dict(run_sql(warehouse, statement)[1])


def _roc_auc(scores_by_row, labels):
    return roc_area(
        [(score, labels[row_id]) for row_id, score in scores_by_row if row_id in labels]
    )


def test_classifier_outperforms_zscore_baseline_on_holdout(
    spark, medium_warehouse, capsys
):
    scores = collect_rows(
        learning.fraud_classifier(spark, medium_warehouse).select(
            "row_id", "fraud_score"
        )
    )
    _, baseline_scores = run_sql(
        medium_warehouse,
        f"SELECT row_id, zscore FROM {select_latest_versions(FLAGGED)} WHERE {HOLDOUT_PREDICATE}",
    )
    labels = _labels_by_row(medium_warehouse)
    assert sorted(row[0] for row in scores) == sorted(row[0] for row in baseline_scores)
    assert _roc_auc(scores, labels) > max(0.9, _roc_auc(baseline_scores, labels))
    assert float(capsys.readouterr().out.split()[-1]) == pytest.approx(
        _roc_auc(scores, labels), abs=0.002
    )


def test_scores_are_independent_of_partitioning_and_holdout_labels(
    spark, tmp_path, odd_warehouse
):
    df = transactions(spark, odd_warehouse)
    reviews = read_table(spark, odd_warehouse, "txn_reviews")
    first = train_and_score(
        df, reviews, learning.HOLDOUT_START, str(tmp_path / "first")
    )
    training_reviews = reviews.join(first.scored, "transaction_id", "left_anti")
    second = train_and_score(
        df.repartition(5),
        training_reviews,
        learning.HOLDOUT_START,
        str(tmp_path / "second"),
    )

    scores, rerun_scores = (
        dict(collect_rows(run.scored.select("row_id", "fraud_score")))
        for run in (first, second)
    )
    assert scores == rerun_scores
    assert all(0 < score < 1 for score in scores.values())
    assert FraudModel.load(spark, str(tmp_path / "first")) == first.model
    assert second.quality.roc_area is None


def test_single_class_training_data_gives_constant_score(spark, small_warehouse):
    features = build_behaviour_features(transactions(spark, small_warehouse))
    model = FraudModel.train(features.withColumn("is_fraud", F.lit(False)))
    [(score,)] = collect_rows(model.score(features).select("fraud_score").distinct())
    assert 0 < score < 0.01


def test_every_flagged_transaction_lists_its_risk_factors(spark, medium_warehouse):
    explained = learning.explain_fraud_scores(spark, medium_warehouse).collect()
    labels = {factor.label for factor in build_risk_factors()}
    assert explained
    for row in explained:
        assert row.fraud_score > learning.FLAGGING_SCORE
        assert set(row.anomaly_types) <= labels
        assert row.reason.count("(odds x") == len(row.anomaly_types) > 0


def test_explanation_ranks_risk_factors_by_contribution(spark):
    model = FraudModel(
        -2.0, {"night": (1.0, 0.0), "away": (4.0, 0.25), "rare_merchant": (-1.0, 0.0)}
    )
    features = frame(
        [(5.0, None, 3, 1.8, 4, 0.0, 0.0, 1.0, 0.75)],
        "amount double, kind string, hour int, level double, account_rows bigint, level_offset double, "
        "level_score double, merchant_rarity double, location_rarity double",
    )
    explained = model.explain(model.score(features)).first()
    assert explained.anomaly_types == ["Location", "Time of Day"]
    assert explained.reason == (
        "Fraud score 0.50: 75% of the account's transactions are made elsewhere (odds x7.4); "
        "it was made in the hour from 03:00 (odds x2.7)."
    )


def test_outlier_scores_detect_fraud_without_labels(spark, medium_warehouse):
    scores = learning.multivariate_outlier_scores(spark, medium_warehouse).select(
        "row_id", "outlier_score"
    )
    assert _roc_auc(collect_rows(scores), _labels_by_row(medium_warehouse)) > 0.85


def test_outlier_scores_cover_edge_cases_and_are_deterministic(spark, odd_warehouse):
    df = transactions(spark, odd_warehouse)
    scores, rerun_scores = (
        sorted(
            collect_rows(
                with_outlier_score(build_behaviour_features(input_df)).select(
                    "row_id", "outlier_score"
                )
            )
        )
        for input_df in (df, df.repartition(5))
    )
    assert scores == rerun_scores
    assert len(scores) == df.count()
    assert all(math.isfinite(score) for _, score in scores)


def test_merchants_and_locations_use_exact_string_matching(spark):
    rows = [
        (row_id, None, None, None, "A", "5", "Shop", None, "Town")
        for row_id in range(20)
    ]
    raw = frame(
        [*rows, (20, None, None, None, "A", "5", "SHOP ", None, "town")],
        SCHEMAS["raw_txns"],
    )
    actual = (
        build_behaviour_features(with_valid_amounts(raw))
        .where("row_id = 20")
        .select("merchant_rarity", "location_rarity")
    )
    assert_same_rows(actual, [(1.0, 20 / 21)])


@pytest.mark.parametrize(
    "name", ["small_warehouse", "medium_warehouse", "odd_warehouse"]
)
def test_segments_are_compact_and_deterministic(spark, request, name):
    warehouse = request.getfixturevalue(name)
    rows = collect_rows(learning.account_segments(spark, warehouse))
    log_amount = "ln(1 + abs(amount))"
    statement = f"SELECT account_id, ln(count(*)), avg({log_amount}), stddev_pop({log_amount}) FROM {TRANSACTIONS} GROUP BY 1"
    assert_same_rows([row[:4] for row in rows], run_sql(warehouse, statement)[1])

    features = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert distances[np.arange(len(rows)), segments].sum() <= 0.5 * (points**2).sum()
    assert_same_rows(
        segment_accounts(transactions(spark, warehouse).repartition(5)), rows
    )


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, different):
    accounts = {f"A{i}": [10 ** min(i, different - 1)] for i in range(300)}
    segments = segment_accounts(amounts(accounts)).select("segment").distinct()
    assert_same_rows(segments, [(segment,) for segment in range(min(different, 5))])


def test_near_identical_accounts_leave_no_segment_empty(spark):
    accounts = {"FAR": [1e9], **{f"A{i}": [100 + i / 100] for i in range(6)}}
    assert segment_accounts(amounts(accounts)).select("segment").distinct().count() == 5


def test_expected_amount_model_outperforms_account_mean_baseline(
    spark, medium_warehouse
):
    predictions = collect_rows(learning.expected_amount_model(spark, medium_warehouse))
    _, baseline = run_sql(
        medium_warehouse,
        f"""
        SELECT row_id, ln(amount), ln(amount) - coalesce(
            avg(ln(amount)) FILTER (NOT {HOLDOUT_PREDICATE}) OVER (PARTITION BY account_id),
            avg(ln(amount)) FILTER (NOT {HOLDOUT_PREDICATE}) OVER ())
        FROM {TRANSACTIONS} WHERE amount > 0 QUALIFY {HOLDOUT_PREDICATE}""",
    )
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in baseline])
    assert all(
        residual == log_amount - expected
        for _, log_amount, expected, residual in predictions
    )
    assert sum(row[3] ** 2 for row in predictions) < 0.9 * sum(
        row[2] ** 2 for row in baseline
    )


def test_unseen_categories_fall_back_to_global_mean(spark):
    schema = "row_id bigint, account_id string, merchant string, transaction_type string, amount double"
    model = ExpectedAmountModel.train(
        frame([(1, None, "M", "T", 10.0), (2, "A", None, None, 1000.0)], schema)
    )
    holdout_df = frame(
        [
            (3, "new", "new", "new", 1.0),
            (4, None, "new", "new", 1.0),
            (5, "A", "M", "T", -5.0),
        ],
        schema,
    )
    predictions = dict(
        collect_rows(model.predict(holdout_df).select("account_id", "expected_log"))
    )
    assert predictions.keys() == {"new", None}
    assert predictions[None] < predictions["new"] == pytest.approx(math.log(100))
