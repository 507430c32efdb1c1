"""Jobs over all transactions keep shuffle volume low, even when no table is small enough to auto-broadcast."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgersift.jobs.audit_trail import AuditTrail
from ledgersift.jobs.fraud_scoring import train_and_score
from ledgersift.models import features
from ledgersift.operators import sieve
from ledgersift.plans.inputs import transactions
from ledgersift.plans.learning import explain_fraud_scores
from ledgersift.plans.screening_sql import RISK_PROPAGATION
from ledgersift.sources.tables import SCHEMAS
from ledgersift.streaming.alerts import LiveAnomalyTable
from ledgersift.streaming.fraud import RefreshingFraudScores, combine_feeds
from ledgersift.transactions.cleaning import with_valid_amounts
from ledgersift.transactions.network import propagate_risk
from ledgersift.workspace import materialize
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import frame
from tests.measuring import measured
from tests.settings import NO_BROADCASTS, changed_settings

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with changed_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(scope="module")
def raw(spark):
    """Generate synthetic raw transactions, 10% of them in one account. The last 100 transaction IDs are duplicates."""
    return materialize(
        spark.range(ROW_COUNT, numPartitions=2).selectExpr(
            "id AS row_id",
            f"if(id < {ROW_COUNT * 0.8}, DATE '2024-01-01', DATE '2024-06-01') AS load_date",
            "'01-01-2024 10:00' AS txn_time",
            f"string(id % {ROW_COUNT - 100}) AS transaction_id",
            "if(id % 10 = 0, 'HOT', nullif(string(id % 199), '1')) AS account_id",
            "string(if(id % 999 = 0, 9000, id % 97)) AS amount",
            "nullif(string(id % 211), '1') AS merchant",
            "'Purchase' AS transaction_type",
            "nullif(string(id % 3), '1') AS txn_location",
        )
    )


@pytest.mark.parametrize("slots", [1, sieve.SLOTS])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    odd, even = ([(str(i),) for i in range(start, 400, 2)] for start in (1, 0))
    df = frame([*odd, *even, *even, (None,)], "key string")
    lookup_df = frame([*odd, *odd, (None,)], "key string")
    assert_same_rows(sieve.bloom_semi_join(df, lookup_df, ["key"]), [*odd, (None,)])
    assert_same_rows(sieve.bloom_anti_join(df, lookup_df, ["key"]), [*even, *even])


def test_streaming_scoring_shuffles_batch_once(spark, tmp_path, raw):
    job = RefreshingFraudScores(spark, str(tmp_path))
    feed = combine_feeds(raw, frame([], SCHEMAS["txn_reviews"]))
    with measured(spark) as metrics:
        job.store.apply("all", lambda batch: job.process(feed, batch))
    assert job.result().count() == ROW_COUNT
    # The behaviour profiles have about as many rows as the input and are sorted before being written.
    assert sum(metrics.shuffled) < 3 * ROW_COUNT


def test_incremental_features_match_single_batch_with_long_histories_and_stale_profiles(
    spark, monkeypatch, raw
):
    monkeypatch.setattr(features, "SMALL_GROUP", 100)
    df = with_valid_amounts(raw.where("row_id < 3000"))
    profiles = frame([], features.HABITS)
    single_batch_features, _ = features.build_incremental_features(df, profiles)
    for batch_no in range(3):
        batch_features, profile_updates = features.build_incremental_features(
            df.where(F.floor(F.col("row_id") / 1000) == batch_no), profiles
        )
        profiles = materialize(profiles.unionByName(profile_updates))
    assert_same_rows(batch_features, single_batch_features.where("row_id >= 2000"))


def _generate_reviews(raw):
    """Generate synthetic reviews for a sample of transactions, labelling the high amounts as fraud."""
    return raw.where("row_id % 111 = 0").selectExpr(
        "transaction_id",
        "TIMESTAMP_NTZ '2024-07-01' AS reviewed_at",
        "amount = '9000' AS is_fraud",
    )


def test_only_scored_and_labelled_rows_are_joined_with_behaviour_profiles(
    spark, tmp_path, raw
):
    df = with_valid_amounts(raw.withColumn("merchant", F.lit("Shop")))
    with measured(spark) as metrics:
        scored = train_and_score(
            df, _generate_reviews(raw), date(2024, 5, 1), str(tmp_path / "model")
        ).scored
    assert_same_rows(
        scored.select("row_id"), raw.where(F.month("load_date") == 6).select("row_id")
    )
    assert sum(metrics.shuffled) < 2 * ROW_COUNT


def test_explaining_scores_shuffles_little_more_than_ids(spark, tmp_path, raw):
    raw.withColumn("merchant", F.lit("Shop")).write.parquet(
        str(tmp_path / "raw_txns.parquet")
    )
    _generate_reviews(raw).write.parquet(str(tmp_path / "txn_reviews.parquet"))
    with measured(spark) as metrics:
        explained = materialize(explain_fraud_scores(spark, str(tmp_path)))
    assert_same_rows(
        explained.select("row_id"),
        raw.where("month(load_date) = 6 AND amount = '9000'").select("row_id"),
    )
    assert sum(metrics.shuffled) < 2 * ROW_COUNT


def test_explaining_scores_shuffles_history_once_regardless_of_merchant_cardinality(
    spark, tmp_path, raw
):
    raw.write.parquet(str(tmp_path / "raw_txns.parquet"))
    _generate_reviews(raw).write.parquet(str(tmp_path / "txn_reviews.parquet"))
    with measured(spark) as metrics:
        explained = materialize(explain_fraud_scores(spark, str(tmp_path)))
    assert_same_rows(
        explained.select("row_id"),
        raw.where("month(load_date) = 6 AND amount = '9000'").select("row_id"),
    )
    assert sum(metrics.shuffled) < 1.6 * ROW_COUNT


def test_features_are_unchanged_for_large_accounts_and_filtered_rows(monkeypatch, raw):
    df = with_valid_amounts(raw.where("row_id < 3000").union(raw.where("row_id < 500")))
    expected = materialize(features.build_behaviour_features(df))
    monkeypatch.setattr(features, "SMALL_GROUP", 15)
    assert_same_rows(features.build_behaviour_features(df), expected)
    assert_same_rows(
        features.build_behaviour_features(df, lambda txns: txns.where("amount < 9")),
        expected.where("amount < 9"),
    )


def test_backdated_version_supersedes_holdout_transaction(tmp_path, raw):
    holdout_df = raw.where(F.col("row_id").between(ROW_COUNT - 300, ROW_COUNT - 200))
    backdated_df = holdout_df.where("row_id % 2 = 0").withColumns(
        {"row_id": F.col("row_id") + ROW_COUNT, "load_date": F.lit(date(2024, 1, 1))}
    )
    df = with_valid_amounts(holdout_df.unionByName(backdated_df))
    reviews = frame([], SCHEMAS["txn_reviews"])
    scored = train_and_score(
        df, reviews, date(2024, 5, 1), str(tmp_path / "model")
    ).scored
    assert_same_rows(
        scored.select("row_id"), holdout_df.where("row_id % 2 = 1").select("row_id")
    )


def test_audit_trail_corrections_and_reads_do_not_shuffle_unchanged_versions(
    spark, tmp_path, raw
):
    corrections = raw.where("row_id % 101 = 0").selectExpr(
        "row_id AS change_id",
        "TIMESTAMP_NTZ '2024-07-01' AS changed_at",
        "false AS is_delete",
        *raw.columns[2:],
    )
    trail = AuditTrail(spark, str(tmp_path))
    trail.start(raw)
    with measured(spark) as metrics:
        trail.add(corrections, "corrections")
        versions = materialize(trail.versions())
    assert versions.count() == ROW_COUNT - 100 + corrections.count()
    assert versions.where(F.isnull("valid_to")).count() == ROW_COUNT - 100
    assert sum(metrics.shuffled) < ROW_COUNT / 2


def test_live_anomaly_table_does_not_shuffle_normal_amounts(spark, tmp_path, raw):
    job = LiveAnomalyTable(spark, str(tmp_path))
    df = job.prepare(raw)
    job.store.apply(
        "first",
        lambda batch: job.process(df.where(F.col("row_id") < ROW_COUNT / 2), batch),
    )
    with measured(spark) as metrics:
        job.store.apply(
            "second",
            lambda batch: job.process(
                df.where(F.col("row_id") >= ROW_COUNT / 2), batch
            ),
        )
    assert_same_rows(job.result(), job.detector.detect(df).select(*job.output.columns))
    assert max(metrics.shuffled) < ROW_COUNT / 20


def test_risk_propagation_iterations_do_not_shuffle_individual_edges(spark, raw):
    with measured(spark) as metrics:
        assert len(propagate_risk(with_valid_amounts(raw)).collect()) == 199
    # Expected large shuffles: join rows to baselines, aggregate them into edges, and attach both endpoint IDs.
    assert sum(row_count > ROW_COUNT / 2 for row_count in metrics.shuffled) <= 4


@pytest.mark.parametrize("max_hubs", [0, 3])
def test_max_hubs_does_not_change_propagated_risk(spark, odd_warehouse, max_hubs):
    actual = propagate_risk(
        transactions(spark, odd_warehouse), links_per_shard=4, max_hubs=max_hubs
    )
    assert_matches_sql(actual, odd_warehouse, RISK_PROPAGATION)
