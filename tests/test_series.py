"""Chunked series match standard window functions without moving a long series into a single partition."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments
from ledgersift.operators.asof import join_as_of
from ledgersift.operators.cut_points import CHUNK_COL
from ledgersift.operators.medians import with_median
from ledgersift.operators.series import Series
from ledgersift.operators.smoothing import (
    with_exponential_averages,
    with_moving_average,
)
from ledgersift.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import frame
from tests.settings import changed_settings

ROW_COUNT = 30_000
ORDER = ["time", "id"]


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Build two long series (one with a null key) and many short ones, with tied timestamps and frequent nulls."""
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'long' WHEN 1 THEN concat('short', id % 1000) END AS key",
            "IF(id % 5 = 0, NULL, TIMESTAMP_NTZ '2024-03-10 01:00:00')"
            " + INTERVAL '7.000001' SECOND * pmod(hash(id), 999) AS time",
            "IF(pmod(hash(id, 1), 3) = 0, NULL, double(pmod(hash(id, 2), 1000))) AS value",
        )
    )


def test_long_series_are_chunked_even_with_tied_timestamps(rows):
    chunks = (
        Series.of(rows, ["key"], ORDER, lookback=2)
        .rows.groupBy("key", CHUNK_COL)
        .count()
        .collect()
    )
    assert max(chunk["count"] for chunk in chunks) < ROW_COUNT / 20
    assert ROW_COUNT < sum(chunk["count"] for chunk in chunks) < ROW_COUNT * 1.1
    assert {chunk.key for chunk in chunks if chunk[CHUNK_COL] is not None} == {
        "long",
        None,
    }


@pytest.mark.parametrize("length", [1, 3, 24])
def test_moving_average_matches_standard_window(rows, plain, length):
    expected = rows.withColumn(
        "moving_avg", F.avg("value").over(plain.rowsBetween(1 - length, 0))
    )
    assert_same_rows(
        with_moving_average(rows, ["key"], ORDER, "value", length), expected
    )


def test_running_aggregates_match_standard_window_and_exclude_overlap_rows(rows, plain):
    preceding_window = plain.rowsBetween(Window.unboundedPreceding, -1)
    series = Series.of(rows, ["key"], ORDER, lookback=3)
    preceding_moments = Moments.named("earlier")
    actual = (
        series.with_columns({"third_last": series.lag("id", 3)})
        .with_position("position", "length")
        .with_earlier_max("largest", F.col("value"))
        .with_earlier_moments("earlier", "value")
        .to_frame()
        .select(
            "id",
            "third_last",
            "position",
            "length",
            "largest",
            preceding_moments.mean,
            preceding_moments.deviation(),
        )
    )
    expected = rows.select(
        "id",
        F.lag("id", 3).over(plain),
        F.row_number().over(plain) - 1,
        F.count("*").over(Window.partitionBy("key")),
        F.max("value").over(preceding_window),
        F.avg("value").over(preceding_window),
        F.stddev_samp("value").over(preceding_window),
    )
    assert_same_rows(actual, expected)


def test_all_rows_form_one_series_without_partition_keys(rows):
    numbered = Series.of(rows, [], ["id"]).with_position("position").to_frame()
    assert numbered.where("position = id").count() == ROW_COUNT


def test_offsets_outside_lookback_are_rejected(rows):
    series = Series.of(rows, ["key"], ORDER, lookback=2)
    with pytest.raises(ValueError):
        series.lag("value", 3)
    with pytest.raises(ValueError):
        series.frame(-1, 1)


def test_exponential_averages_match_recurrence_across_chunks_and_arrow_batches(
    spark, rows
):
    non_null_df = rows.where("value IS NOT NULL")
    spans = {"fast": 3, "slow": 5000}
    expected, emas_by_key = [], {}
    for row_id, key, value in collect_rows(
        non_null_df.orderBy(*ORDER).select("id", "key", "value")
    ):
        previous_emas = emas_by_key.get(key, [value] * len(spans))
        emas_by_key[key] = [
            ema + 2 / (span + 1) * (value - ema)
            for ema, span in zip(previous_emas, spans.values())
        ]
        expected.append((row_id, *emas_by_key[key]))
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "10000"}
    ):
        actual = with_exponential_averages(non_null_df, ["key"], ORDER, "value", spans)
        assert_same_rows(actual.select("id", *spans), expected)


def test_median_matches_builtin_median(rows):
    non_null_df = rows.where("value IS NOT NULL")
    expected = non_null_df.withColumn(
        "middle", F.median("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_median(non_null_df, ["key"], F.col("value"), "id", "middle"), expected
    )


def test_as_of_join_matches_latest_quote_per_key_at_or_before_event_time(spark):
    noon = datetime(2024, 1, 1, 12)
    microsecond = timedelta(microseconds=1)
    quotes = frame(
        [("a", noon, 1.0), ("a", noon + microsecond, None), (None, noon, 3.0)],
        "key string, at timestamp_ntz, rate double",
    )
    expected = [
        ("a", noon - microsecond, None, None),
        ("a", noon, noon, 1.0),
        ("a", noon, noon, 1.0),
        ("a", noon + timedelta(days=900), noon + microsecond, None),
        ("a", None, None, None),
        ("b", noon, None, None),
        (None, noon + microsecond, noon, 3.0),
    ]
    events = frame([row[:2] for row in expected], "key string, time timestamp_ntz")
    assert_same_rows(join_as_of(events, quotes, "time", "at", ["key"]), expected)
