"""Tests for joins, deduplication by key, time windows and connected components."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments
from ledgersift.operators.components import connected_components
from ledgersift.operators.group_sizes import split_by_group_size
from ledgersift.operators.joins import join_groups, null_safe_join, with_partition_id
from ledgersift.operators.time_windows import trailing_moments, window_sums
from ledgersift.operators.versions import earliest_per_key, latest_per_key
from tests.comparing import assert_same_rows
from tests.made_up import START, frame
from tests.settings import NO_BROADCASTS, changed_settings

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def skewed(spark):
    ids = spark.range(30_000, numPartitions=200)
    return ids.selectExpr("id", "IF(id % 2 = 0, NULL, concat('k', id % 10000)) AS key")


def test_join_groups_matches_left_join_for_hot_and_normal_keys(skewed):
    groups = (
        skewed.groupBy("key")
        .agg(F.count("*").alias("rows"), F.max("id").alias("last"))
        .where("last % 7 != 0")
    )
    assert_same_rows(
        join_groups(skewed, groups, ["key"], "rows"),
        null_safe_join(skewed, groups, ["key"], "left"),
    )


def test_join_groups_applies_filter_to_hot_and_normal_keys(skewed):
    groups = skewed.groupBy("key").agg(
        F.count("*").alias("rows"), F.max("id").alias("last")
    )
    is_last = F.col("id") == F.col("last")
    assert_same_rows(
        join_groups(skewed, groups, ["key"], "rows", is_last),
        null_safe_join(skewed, groups, ["key"]).where(is_last),
    )


@pytest.mark.parametrize("has_id", [True, False])
def test_join_groups_distributes_hot_key_across_partitions(spark, skewed, has_id):
    df = skewed if has_id else with_partition_id(skewed.drop("id"))
    with changed_settings(
        spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = join_groups(df, skewed.groupBy("key").count(), ["key"], "count")
        partition_counts = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("count").alias("rows"))
            .collect()
        )
    assert len(partition_counts) == 8
    assert max(partition.rows for partition in partition_counts) < 1.2 * 30_000 / 8


def test_aqe_skew_join_splits_unmatched_hot_key(spark, skewed, capsys):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with changed_settings(spark, {**NO_BROADCASTS, **low_skew_thresholds}):
        joined = join_groups(
            skewed.coalesce(8), skewed.dropna().groupBy("key").count(), ["key"], "count"
        )
        assert len(joined.collect()) == 30_000
        joined.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("limit, small_rows", [(15_000, 30_000), (3, 15_000), (2, 0)])
def test_split_by_group_size_preserves_all_rows(skewed, limit, small_rows):
    small_df, large_df = split_by_group_size(skewed, ["key"], limit)
    assert small_df.count() == small_rows
    assert (0 if large_df is None else large_df.count()) == 30_000 - small_rows


def test_deduplication_keeps_whole_record_including_nulls():
    df = frame(
        [("a", 1, "old"), ("a", 2, None), (None, 3, "x"), (None, 3, "x")],
        "key string, at int, note string",
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["at"], F.count("*")),
        [("a", 2, None, 2), (None, 3, "x", 2)],
    )
    assert_same_rows(
        earliest_per_key(df, ["key"], ["at"]), [("a", 1, "old"), (None, 3, "x")]
    )


def _make_events(points):
    rows = [
        (key, START + timedelta(minutes=minute), value) for key, minute, value in points
    ]
    return frame(rows, "key string, time timestamp_ntz, value double")


@pytest.fixture
def points():
    rng = random.Random(3)
    return [
        (rng.choice(["a", None]), rng.randrange(-60, 60), float(rng.randrange(50)))
        for _ in range(200)
    ]


@pytest.mark.parametrize("before, after", [(0, 0), (6, 0), (5, 5)])
def test_window_sums_match_brute_force(points, before, after):
    expected = {
        (
            key,
            START + timedelta(minutes=minute),
            sum(v for k, t, v in points if k == key and -before <= t - minute <= after),
        )
        for key, minute, _ in points
    }
    assert_same_rows(
        window_sums(
            _make_events(points),
            ["key"],
            "time",
            {"sum": F.col("value")},
            before,
            after,
        ),
        expected,
    )


def test_trailing_moments_match_brute_force_after_outlier_leaves_window(points):
    points = [*points, ("a", -30, 1e13)]
    expected = set()
    for key, minute, _ in points:
        window_values = [
            value for k, t, value in points if k == key and minute - 7 <= t < minute
        ]
        stddev = statistics.stdev(window_values) if len(window_values) > 1 else None
        expected.add(
            (key, START + timedelta(minutes=minute), len(window_values), stddev)
        )
    trailing = Moments.named("trailing")
    actual = trailing_moments(_make_events(points), ["key"], "time", "value", 7)
    assert_same_rows(
        actual.select("key", "time", trailing.count, trailing.deviation()), expected
    )


def test_connected_components_handle_long_chains_and_ignore_self_loops():
    chain = random.Random(5).sample(range(150), 150)
    star = [(1000, leaf) for leaf in range(500, 520)]
    edges = frame(
        [*zip(chain, chain[1:]), *star, *star, (2000, 2000)], "one int, other int"
    )
    expected = [(node, 0) for node in chain] + [
        (node, 500) for node in (1000, *range(500, 520))
    ]
    assert_same_rows(connected_components(edges, "one", "other"), expected)
