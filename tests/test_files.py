"""Tests for file readers and writers. All file contents, including the malformed lines, are synthetic."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgersift.cli import main
from ledgersift.jobs import detection
from ledgersift.jobs.bar_loading import load_complete_bars
from ledgersift.jobs.detection import detect_strict, report_summary
from ledgersift.jobs.loading import TransactionLoader
from ledgersift.jobs.moving_average import export_moving_average
from ledgersift.sources import text_files
from ledgersift.sources.bar_files import (
    conform_to_bar_schema,
    read_inferred,
    read_typed,
)
from ledgersift.sources.csv_export import export_csv, read_export
from ledgersift.sources.line_archive import restore_files
from ledgersift.sources.tables import SCHEMAS
from ledgersift.sources.transaction_files import read_lenient, read_strict
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import CSV_HEADER, TSV_HEADER, frame, write_lines
from tests.settings import changed_settings
from tests.stopping import stop_after_commit

VALID_LINE = "13-01-2024 08:00,T1,A1,60000,Shop,Purchase,Town"
VALID_ROW = (datetime(2024, 1, 13, 8), "T1", "A1", 60_000.0, "Shop", "Purchase", "Town")
BAR_LINE = "2024-03-10 02:30:00\t1\t2.5\t0.5\t2\t7"
BAR_ROW = (datetime(2024, 3, 10, 2, 30), 1.0, 2.5, 0.5, 2.0, 7)


def test_lenient_reader_maps_columns_by_position(spark, tmp_path):
    lines = [
        't, T1 ,"","1,200","The ""Shop"", Ltd",a\\b,#x,extra',
        "",
        "t,T2,A2",
        ",,,,,,",
    ]
    assert_same_rows(
        read_lenient(spark, write_lines(tmp_path / "a.csv", "any header", *lines)),
        [
            ("t", " T1 ", None, "1,200", 'The "Shop", Ltd', "a\\b", "#x"),
            ("t", "T2", "A2", *[None] * 4),
            (None,) * 7,
        ],
    )


def test_strict_mode_rejects_only_files_with_malformed_lines(spark, tmp_path, capsys):
    errors_by_line = {
        "": "fewer than seven fields",
        '13-01-2024 08:00,T1,A1,5,"Shop, Ltd",Purchase': "fewer than seven fields",
        VALID_LINE.replace("13-01", "32-01"): "invalid time",
        VALID_LINE.replace("60000", '"1,200"'): "invalid amount",
        VALID_LINE.replace("60000", "NaN"): "invalid amount",
    }
    for i, line in enumerate(errors_by_line):
        write_lines(tmp_path / f"bad{i}.csv", CSV_HEADER, VALID_LINE, line, VALID_LINE)
    write_lines(tmp_path / "header-like-data.csv", VALID_LINE, f"{VALID_LINE},extra")
    write_lines(tmp_path / "header-only.csv", CSV_HEADER)

    assert_same_rows(detect_strict(spark, str(tmp_path)).select("data"), [(VALID_ROW,)])
    messages = sorted(
        re.findall("^Error processing file: .*", capsys.readouterr().err, re.MULTILINE)
    )
    assert len(messages) == len(errors_by_line)
    for i, (message, error) in enumerate(zip(messages, errors_by_line.values())):
        assert f"bad{i}.csv: {error}" in message


def test_header_is_skipped_once_when_file_spans_multiple_partitions(spark, tmp_path):
    write_lines(tmp_path / "long.csv", CSV_HEADER, *[VALID_LINE] * 300)
    write_lines(tmp_path / "long-bad.csv", CSV_HEADER, *[VALID_LINE] * 299, CSV_HEADER)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = read_strict(spark, str(tmp_path))
    assert_same_rows(result.transactions, [VALID_ROW] * 300)
    assert result.refused.count() == 1


def test_large_archived_file_is_restored_as_single_file_and_rejected_entirely(
    spark, tmp_path, capsys
):
    line_count = 260_000
    line_text = F.when(F.col("id") == line_count, "short").otherwise(
        F.concat(F.lit(f"{VALID_LINE},"), "id")
    )
    lines_df = (
        spark.range(line_count, 0, -1)
        .select(F.lit(1), "id", line_text)
        .toDF("file_id", "line_no", "line_text")
    )
    restore_files(lines_df, str(tmp_path / "restored"))

    [restored_file] = tmp_path.glob("restored/**/*.txt")
    assert restored_file.read_text().splitlines() == [
        *(f"{VALID_LINE},{i}" for i in range(1, line_count)),
        "short",
    ]
    assert main(["summary", str(tmp_path / "restored"), "--strict"]) == 0
    assert "Total anomalies detected: 0" in capsys.readouterr().out


@pytest.mark.parametrize("few_files", [0, text_files.FEW_FILES])
def test_blank_header_is_restored_verbatim_and_treated_as_header(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(text_files, "FEW_FILES", few_files)
    folder = tmp_path / "restored"
    restore_files(
        frame([(1, 2, VALID_LINE), (1, 1, "")], SCHEMAS["txn_csv_lines"]), str(folder)
    )
    assert [file.read_text() for file in folder.glob("**/*.txt")] == [
        f"\n{VALID_LINE}\n"
    ]
    assert_same_rows(read_lenient(spark, str(folder)), [VALID_LINE.split(",")])
    assert_same_rows(read_strict(spark, str(folder)).transactions, [VALID_ROW])


def test_all_readers_discover_files_recursively(spark, tmp_path):
    inbox = tmp_path / "inbox"
    for name in ("a.csv", "feb/b.csv", "year=2024/march/c.csv"):
        write_lines(inbox / name, CSV_HEADER, VALID_LINE)
    loader = TransactionLoader(spark, str(tmp_path / "table"))
    loader.load(str(inbox))
    dfs = (
        loader.result(),
        read_lenient(spark, str(inbox)),
        read_strict(spark, str(inbox)).transactions,
    )
    assert [df.count() for df in dfs] == [3, 3, 3]


def test_rejected_files_beyond_print_limit_are_counted_and_stored(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(detection, "PRINTED_REFUSALS", 2)
    for i in range(4):
        write_lines(tmp_path / "inbox" / f"{i}.csv", CSV_HEADER, "short")
    detect_strict(
        spark, str(tmp_path / "inbox"), refusals_folder=str(tmp_path / "refused")
    )
    stderr = capsys.readouterr().err
    assert (
        stderr.count("fewer than seven fields") == 2
        and "4 files were refused" in stderr
    )
    assert spark.read.parquet(str(tmp_path / "refused")).count() == 4


def test_summary_is_printed(spark, tmp_path, capsys):
    report_summary(spark, write_lines(tmp_path / "a.csv", CSV_HEADER, VALID_LINE))
    assert capsys.readouterr().out.splitlines() == [
        "=== Summary ===",
        "Total anomalies detected: 1",
        "",
        "Anomaly type breakdown:",
        "High Amount    : 1",
    ]


@pytest.mark.parametrize("strict", [False, True])
def test_missing_input_is_reported_and_raises(spark, tmp_path, capsys, strict):
    with pytest.raises(AnalysisException):
        report_summary(spark, str(tmp_path / "missing.csv"), strict)
    assert "Error processing file: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_loader_partitions_by_month_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    target = tmp_path / "table"
    write_lines(
        inbox / "a.csv",
        CSV_HEADER,
        VALID_LINE,
        VALID_LINE,
        "soon,T2,A1,5",
        "",
        "t,T3,A1,$5",
    )
    for _ in range(2):
        TransactionLoader(spark, str(target)).load(str(inbox))
    write_lines(inbox / "b.csv", CSV_HEADER, VALID_LINE.replace("13-01", "13-02"))
    loader = TransactionLoader(spark, str(target))
    loader.load(str(inbox))

    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_same_rows(
        loader.result().select("txn_month"),
        [(january,), (january,), (None,), (february,)],
    )
    assert_same_rows(
        loader.quarantine().select("transaction_id", "amount"), [("T3", "$5")]
    )
    assert list(target.glob("transactions/*/txn_month=2024-02-01"))


def test_loader_commits_backlog_in_batches_and_resumes_after_interruption(
    spark, tmp_path
):
    for i in range(3):
        write_lines(
            tmp_path / "inbox" / f"{i}.csv",
            CSV_HEADER,
            VALID_LINE,
            VALID_LINE,
            "t,T3,A1,$5",
        )
    loader = TransactionLoader(spark, str(tmp_path / "table"))
    with stop_after_commit():
        loader.load(str(tmp_path / "inbox"), batch_bytes=200)
    assert loader.result().count() == 2
    loader.load(str(tmp_path / "inbox"), batch_bytes=200)
    assert (
        len(loader.store.batch_ids()),
        loader.result().count(),
        loader.quarantine().count(),
    ) == (3, 6, 3)


def _read_inferred_bars(spark, path):
    return conform_to_bar_schema(read_inferred(spark, str(path)).lines).drop("line_id")


def test_valid_bars_are_unchanged_when_columns_are_inferred_as_strings(spark, tmp_path):
    write_lines(tmp_path / "symbol=0700" / "clean.tsv", TSV_HEADER, BAR_LINE)
    clean_df = read_inferred(spark, str(tmp_path)).lines.drop("line_id")
    assert [dtype for _, dtype in clean_df.dtypes] == [
        "timestamp_ntz",
        "int",
        "double",
        "double",
        "int",
        "int",
        "string",
    ]
    assert_same_rows(_read_inferred_bars(spark, tmp_path), [("0700", *BAR_ROW)])

    write_lines(
        tmp_path / "symbol=0700" / "dirty.tsv", TSV_HEADER, "soon\tn/a\tinf\tNaN\t\t1.5"
    )
    assert_same_rows(
        _read_inferred_bars(spark, tmp_path),
        [("0700", *BAR_ROW), ("0700", *[None] * 6)],
    )


def test_bar_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_lines(tmp_path / "a.tsv", TSV_HEADER, BAR_LINE)
    reordered = (
        "Note\tTime\tClose\tHigh\tLow\tOpen\tVolume",
        "late\t2024-03-10 02:30:00\t2\t2.5\t0.5\t1\t7",
    )
    write_lines(tmp_path / "b.tsv", *reordered)
    assert_same_rows(_read_inferred_bars(spark, tmp_path), [("", *BAR_ROW)] * 2)


def test_java_specific_numeric_literals_are_invalid_prices_in_both_readers(
    spark, tmp_path
):
    source_path = write_lines(
        tmp_path / "a.tsv", TSV_HEADER, "2024-03-10 02:30:00\t1\t2.5\t0x1p3\t5d\t7"
    )
    assert_same_rows(
        _read_inferred_bars(spark, source_path), [("", *BAR_ROW[:3], None, None, 7)]
    )
    assert_same_rows(
        read_typed(spark, source_path).rejected.select("missing"),
        [("low_price, close_price",)],
    )


def test_bar_symbol_is_derived_from_folder_name(spark, tmp_path):
    symbols_by_path = {
        "a.tsv": "",
        "EURUSD/2024/a.tsv": "EURUSD",
        "S&P 500+/a.tsv": "S&P 500+",
        "x/symbol=A%2FB/a.tsv": "A/B",
    }
    for path in symbols_by_path:
        write_lines(tmp_path / "my bars" / path, TSV_HEADER, BAR_LINE)
    expected = [(symbol,) for symbol in symbols_by_path.values()]
    assert_same_rows(
        _read_inferred_bars(spark, tmp_path / "my bars").select("symbol"), expected
    )
    assert_same_rows(
        read_typed(spark, f"{tmp_path}/my bars/*").bars.select("symbol"), expected
    )


def test_header_missing_required_columns_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="low, close, volume"):
        read_inferred(
            spark, write_lines(tmp_path / "a.tsv", "time\topen\thigh", "x\t1\t2")
        )


def test_bar_loader_splits_input_into_typed_bars_and_rejected_lines(
    spark, tmp_path, capsys
):
    lines = [
        "whenever\t1\t1\t2\t1\t5\textra",
        "",
        "t\t1\t2\t1\tnan\t5",
        "t\t1\t2",
        "\t1\t2\t1\t1\t2147483648",
    ]
    source_path = write_lines(tmp_path / "a.tsv", TSV_HEADER, *lines)
    rejected_path = str(tmp_path / "rejected")
    assert_same_rows(
        load_complete_bars(spark, source_path, rejected_path),
        [("", "whenever", 1.0, 1.0, 2.0, 1.0, 5)],
    )
    assert_same_rows(
        spark.read.parquet(rejected_path).select("missing"),
        [("close_price",), ("low_price, close_price, volume",), ("bar_time, volume",)],
    )
    assert "Rejected bar lines: 3" in capsys.readouterr().err


def _read_exported_lines(folder: Path) -> list[str]:
    return sorted(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )


def test_moving_average_rerun_overwrites_previous_output(spark, tmp_path, capsys):
    bars = [
        f"2024-01-0{day} 00:00:00\t1\t9\t1\t{close}\t5"
        for day, close in [(3, 8), (1, 2), (2, ""), (8, 4)]
    ]
    write_lines(tmp_path / "in" / "symbol=X" / "a.tsv", TSV_HEADER, *bars[:2])
    export_moving_average(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_lines(tmp_path / "in" / "symbol=X" / "b.tsv", TSV_HEADER, *bars[2:])
    export_moving_average(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert _read_exported_lines(tmp_path / "out") == [
        "X,2024-01-01 00:00:00,1.0,9.0,1.0,2.0,5,2.0",
        "X,2024-01-02 00:00:00,1.0,9.0,1.0,,5,2.0",
        "X,2024-01-03 00:00:00,1.0,9.0,1.0,8.0,5,5.0",
        "X,2024-01-08 00:00:00,1.0,9.0,1.0,4.0,5,6.0",
    ]
    assert "moving_avg" in capsys.readouterr().out

    (tmp_path / "nothing").mkdir()
    with pytest.raises(FileNotFoundError):
        export_moving_average(spark, str(tmp_path / "nothing"), str(tmp_path / "out"))
    assert len(_read_exported_lines(tmp_path / "out")) == 4


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (' a,"b"\n ', datetime(2024, 3, 10, 2, 30, 0, 123456), 0.1 + 0.2),
        (None, None, None),
        ("", None, 1e-300),
    ]
    schema = "name string, time timestamp_ntz, value double"
    export_csv(frame(rows, schema), str(tmp_path / "out"))
    assert set(collect_rows(read_export(spark, str(tmp_path / "out"), schema))) == set(
        rows
    )


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
