"""Idempotency and crash recovery tests for stored tables and the batch jobs that maintain them."""

from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgersift.cli import main
from ledgersift.jobs.audit_trail import AuditTrail
from ledgersift.jobs.backfill import DailyDetectionJob
from ledgersift.jobs.bar_table import BARS_TABLE, BarTable
from ledgersift.jobs.ledger import Ledger
from ledgersift.plans import upkeep_sql
from ledgersift.sources.folders import list_names
from ledgersift.sources.store import Store, Table
from ledgersift.sources.tables import SCHEMAS, read_table
from ledgersift.workspace import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_root,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import START, frame
from tests.stopping import stop_before_commit

NOTES = Table("notes", "key string, note int", key=("key",))
LOG = Table("log", "key string, note int")


def _make_notes(*rows):
    return frame(list(rows), NOTES.schema)


@pytest.mark.parametrize("max_changes", [1, 16])
def test_upserts_update_delete_and_reinsert_keys(spark, tmp_path, max_changes):
    store = Store(spark, str(tmp_path), max_changes)
    batches = [
        ([("a", 1), ("b", 1), (None, 1)], []),
        ([("a", 2), (None, 2)], [("b", None)]),
        ([("c", 3)], [("a", None)]),
        ([("b", 4)], []),
        ([], [(None, None)]),
    ]
    expected = {}
    for batch_no, (upserts, deletes) in enumerate(batches):
        changes = (NOTES, _make_notes(*upserts), _make_notes(*deletes))
        store.apply(
            str(batch_no), lambda batch, changes=changes: batch.upsert(*changes)
        )
        expected = {
            key: note
            for key, note in {**expected, **dict(upserts)}.items()
            if key not in dict(deletes)
        }
        assert_same_rows(store.read(NOTES), expected.items())
        assert len(store.live_folders(NOTES.name)) <= max_changes + 1


def test_compaction_merges_small_folders_without_rewriting_large_one(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_changes=2)
    large_df = spark.range(9_000).selectExpr("md5(string(id)) AS key", "0 AS note")
    batches = [
        (large_df, None),
        (_make_notes(("a", 1)), _make_notes(large_df.first())),
        *((_make_notes((key, 1)), None) for key in "bcde"),
    ]
    for batch_no, (df, deletes) in enumerate(batches):

        def write(batch, df=df, deletes=deletes):
            batch.append(LOG, df)
            batch.upsert(NOTES, df, deletes)

        store.apply(str(batch_no), write)
    for table in (LOG, NOTES):
        base_folder, *delta_folders = store.live_folders(table.name)
        assert base_folder.endswith("-0") and len(delta_folders) <= 2
    assert (store.read(LOG).count(), store.read(NOTES).count()) == (9_005, 9_004)


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def write(batch):
        batch.append(LOG, _make_notes(("a", 1)))
        batch.upsert(NOTES, _make_notes(("a", 1)))

    with stop_before_commit():
        store.apply("first", write)
    assert store.read(LOG).isEmpty() and store.read(NOTES).isEmpty()

    assert store.apply("first", write)
    assert not store.apply("first", write)
    assert_same_rows(store.read(LOG), [("a", 1)])


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError):
        Store(spark, str(tmp_path)).apply("../up", print)


def test_materialized_tables_are_written_under_checkpoint_root(spark):
    assert all(
        get_checkpoint_root(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_only_scratch_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    folders_before = list_names(spark, get_checkpoint_root(spark))
    release(external_df, materialize(external_df))
    assert (
        external_df.count() == 3
        and list_names(spark, get_checkpoint_root(spark)) == folders_before
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner = create_scratch_folder(spark, "inner")
    remaining = {
        f"{get_checkpoint_root(spark)}/{name}"
        for name in list_names(spark, get_checkpoint_root(spark))
    }
    assert outer in remaining and inner not in remaining


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_ledger_handles_out_of_order_and_duplicate_corrections(
    spark, tmp_path, odd_warehouse
):
    corrections = read_table(spark, odd_warehouse, "txn_corrections")
    early = corrections.where("change_id < 250")
    late = corrections.where("change_id >= 250")
    ledger = Ledger(spark, str(tmp_path))
    ledger.start(read_table(spark, odd_warehouse, "raw_txns"))
    ledger.merge(late, "late")

    snapshot = ledger.transactions()
    with stop_before_commit():
        ledger.merge(early, "early")
    assert_same_rows(ledger.transactions(), snapshot)

    for batch_id in ("early", "early", "early-under-another-name"):
        ledger.merge(early, batch_id)
    assert_matches_sql(
        ledger.transactions(), odd_warehouse, upkeep_sql.MERGE_CORRECTIONS
    )


def test_audit_trail_handles_out_of_order_and_duplicate_corrections(
    spark, tmp_path, odd_warehouse
):
    corrections = read_table(spark, odd_warehouse, "txn_corrections")
    trail = AuditTrail(spark, str(tmp_path / "trail"))
    trail.start(read_table(spark, odd_warehouse, "raw_txns"))
    for batch_no, condition in enumerate(["change_id >= 250", "change_id < 300"]):
        trail.add(corrections.where(condition), str(batch_no))
    assert_matches_sql(
        trail.versions(), odd_warehouse, upkeep_sql.TRANSACTION_AUDIT_TRAIL
    )

    versions = sorted(
        collect_rows(
            trail.versions().select("transaction_id", "version_no", "valid_from")
        )
    )
    as_of = next(valid_from for _, version_no, valid_from in versions if version_no > 2)
    expected = {
        key: version_no
        for key, version_no, valid_from in versions
        if (valid_from or datetime.min) <= as_of
    }
    assert (
        main(
            [
                "audit",
                trail.store.root,
                "--at",
                as_of.isoformat(),
                "--output",
                str(tmp_path / "held"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "held")).select(
            "transaction_id", "version_no"
        ),
        expected.items(),
    )


def test_backfill_does_not_mark_days_complete_before_their_data_arrives(
    spark, tmp_path, odd_warehouse
):
    raw = read_table(spark, odd_warehouse, "raw_txns")
    job = DailyDetectionJob(spark, str(tmp_path))
    job.run(raw.limit(0), through=date(2025, 1, 1))
    job.run(
        raw.where(F.col("load_date") <= date(2024, 1, 10)), through=date(2025, 1, 1)
    )
    assert job.finished_through() == date(2024, 1, 10)
    job.run(raw, through=date(2025, 1, 1))
    assert_matches_sql(
        job.anomalies(), odd_warehouse, upkeep_sql.DAILY_DETECTION_BACKFILL
    )


def test_backfill_resumes_from_first_incomplete_day(spark, tmp_path, odd_warehouse):
    raw = read_table(spark, odd_warehouse, "raw_txns")
    job = DailyDetectionJob(spark, str(tmp_path))
    job.run(raw, through=date(2024, 1, 1))
    with stop_before_commit():
        job.run(raw, through=date(2024, 1, 20))
    assert job.finished_through() == date(2024, 1, 1)

    for end_date in (
        date(2024, 1, 10),
        date(2024, 1, 10),
        date(2024, 1, 5),
        date(2024, 1, 20),
    ):
        job.run(raw, end_date)
    job.run(raw.where(F.col("load_date") > date(2024, 1, 20)), through=date(2025, 1, 1))
    assert_matches_sql(
        job.anomalies(), odd_warehouse, upkeep_sql.DAILY_DETECTION_BACKFILL
    )


def test_bar_table_handles_out_of_order_and_overlapping_batches(
    spark, tmp_path, odd_warehouse
):
    feed = read_table(spark, odd_warehouse, "price_bars")
    table = BarTable(spark, str(tmp_path))
    for batch_no, condition in enumerate(
        ["bar_id >= 9000", "bar_id < 9000", "bar_id BETWEEN 5000 AND 15000"]
    ):
        table.upsert(feed.where(condition), str(batch_no))
    assert_matches_sql(
        table.bars(), odd_warehouse, upkeep_sql.UPSERT_BARS_REFRESH_AVERAGE
    )


@pytest.mark.parametrize("days_apart", [1, 4, 30])
def test_upsert_rewrites_only_revised_bar_and_next_two(spark, tmp_path, days_apart):
    def make_bar(bar_id, day, close):
        return bar_id, "X", START + timedelta(day * days_apart), 1.0, 1.0, 1.0, close, 1

    table = BarTable(spark, str(tmp_path))
    table.upsert(
        frame([make_bar(day, day, 3.0) for day in range(1, 11)], SCHEMAS["price_bars"]),
        "first",
    )
    table.upsert(frame([make_bar(99, 5, 6.0)], SCHEMAS["price_bars"]), "revision")
    written = table.store.scan(
        BARS_TABLE, table.store.live_folders(BARS_TABLE.name)[-1:]
    )
    assert_same_rows(
        written.select("bar_id", "moving_avg"), [(99, 4.0), (6, 4.0), (7, 4.0)]
    )
