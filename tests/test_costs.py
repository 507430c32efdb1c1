"""Performance tests for scan pruning in incremental batches, skewed join keys and chart shuffle counts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgersift.jobs.bar_table import BarTable
from ledgersift.operators import pruning
from ledgersift.operators.joins import count_and_join_groups
from ledgersift.plans import charts
from ledgersift.plans.inputs import load_complete_bars
from ledgersift.sources.tables import SCHEMAS
from ledgersift.streaming.alerts import LiveAnomalyTable
from ledgersift.streaming.fraud import RefreshingFraudScores, combine_feeds
from ledgersift.streaming.transactions import TransactionDeduplicator
from ledgersift.workspace import materialize
from tests.comparing import collect_rows
from tests.made_up import START, frame
from tests.measuring import measured
from tests.settings import NO_BROADCASTS, changed_settings

HISTORY_ROW_COUNT = 240_000


def _generate_raw_transactions(ids_df):
    """Generate synthetic raw transactions, skewed so that a third belong to one account."""
    return ids_df.selectExpr(
        "id AS row_id",
        "DATE '2024-01-01' AS load_date",
        "'01-01-2024 10:00' AS txn_time",
        "md5(string(id)) AS transaction_id",
        "if(id % 3 = 0, 'HOT', string(id % 5000)) AS account_id",
        "string(if(id % 999 = 0, 9000, id % 97)) AS amount",
        "string(id % 7) AS merchant",
        "'Purchase' AS transaction_type",
        "'Town' AS txn_location",
    )


@pytest.mark.parametrize(
    "job_class", [TransactionDeduplicator, LiveAnomalyTable, RefreshingFraudScores]
)
def test_incremental_batch_scans_small_fraction_of_history(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path))

    def prepare_batch(ids_df, reviews):
        return materialize(
            job.prepare(
                combine_feeds(
                    _generate_raw_transactions(ids_df),
                    frame(reviews, SCHEMAS["txn_reviews"]),
                )
            )
        )

    existing_id = _generate_raw_transactions(spark.range(1)).first().transaction_id
    history_df = prepare_batch(spark.range(HISTORY_ROW_COUNT), [])
    incremental_df = prepare_batch(
        spark.range(HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 9),
        [(existing_id, START, True)],
    )
    job.store.apply("history", lambda batch: job.process(history_df, batch))
    with measured(spark) as metrics:
        job.store.apply("small", lambda batch: job.process(incremental_df, batch))
    assert 0 < sum(metrics.read) < HISTORY_ROW_COUNT / 10


def test_upsert_of_late_and_new_bars_scans_small_fraction_of_history(spark, tmp_path):
    def generate_bars(ids_df, bar_id_expr):
        time_expr = (
            "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 30 MINUTES * (id div 3) AS bar_time"
        )
        price_exprs = (
            f"double(id) AS {name}_price" for name in ("open", "high", "low", "close")
        )
        return ids_df.selectExpr(
            f"{bar_id_expr} AS bar_id",
            "string(id % 3) AS symbol",
            time_expr,
            *price_exprs,
            "1 AS volume",
        )

    table = BarTable(spark, str(tmp_path))
    table.upsert(generate_bars(spark.range(HISTORY_ROW_COUNT), "id"), "history")
    with measured(spark) as metrics:
        table.upsert(
            generate_bars(
                frame([(3_001,), (HISTORY_ROW_COUNT,)], "id bigint"),
                f"id + {HISTORY_ROW_COUNT}",
            ),
            "small",
        )
    assert 0 < sum(metrics.read) < HISTORY_ROW_COUNT / 10


def test_skewed_key_missing_from_lookup_is_spread_across_partitions(spark):
    with changed_settings(
        spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}
    ):
        txns_df = _generate_raw_transactions(spark.range(30_000))
        joined_df = count_and_join_groups(
            txns_df, frame([("1", 5)], "account_id string, note int"), ["account_id"]
        )
        rows = collect_rows(
            joined_df.select("account_id", "note", F.spark_partition_id())
        )
    assert len(rows) == 30_000 and {account for account, note, _ in rows if note} == {
        "1"
    }
    assert (
        len({partition_id for account, _, partition_id in rows if account == "HOT"})
        == 8
    )


@pytest.mark.parametrize("max_boxes", [1, pruning.MAX_BOXES])
def test_pruning_filter_has_no_false_negatives(spark, monkeypatch, max_boxes):
    monkeypatch.setattr(pruning, "MAX_BOXES", max_boxes)
    schema = "name string, time timestamp_ntz"
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    lookup_keys = [("it's \\ é", dst_gap_time), (None, START), ("", None)]
    stored_df = frame(
        [*lookup_keys, ("a", START), ("z", START), ("", datetime(2025, 1, 1))], schema
    )
    matched = set(
        collect_rows(
            stored_df.where(
                pruning.build_pruning_filter(
                    frame(lookup_keys, schema), ["name", "time"]
                )
            )
        )
    )
    assert matched == {*lookup_keys, *[("a", START)] * (max_boxes == 1)}


@pytest.mark.parametrize(
    "query, most", [(charts.candlestick_chart, 3), (charts.overlay_anomalies, 2)]
)
def test_chart_queries_stay_within_shuffle_limit(spark, medium_warehouse, query, most):
    bar_count = load_complete_bars(spark, medium_warehouse).count()
    with changed_settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        query(spark, medium_warehouse).collect()
    assert 0 < sum(row_count > bar_count / 2 for row_count in metrics.shuffled) <= most
