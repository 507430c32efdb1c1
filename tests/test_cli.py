"""Tests for the command-line interface, using synthetic input files."""

import pytest

from ledgersift.cli import main
from ledgersift.jobs.backfill import DailyDetectionJob
from ledgersift.jobs.loading import TransactionLoader
from ledgersift.streaming.alerts import HighAmountAlerts
from tests.made_up import CSV_HEADER, TSV_HEADER, write_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path):
    lines = (
        f"13-01-2024 08:00,T{amount},A1,{amount},Shop,Purchase,Town"
        for amount in (500, 60_000)
    )
    write_lines(tmp_path / "inbox" / "a.csv", CSV_HEADER, *lines)
    return str(tmp_path / "inbox")


def test_detect_writes_anomalies_using_custom_amount_limit(spark, tmp_path, inbox):
    assert (
        main(
            [
                "detect",
                inbox,
                "--strict",
                "--amount-limit",
                "100",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).select("data.amount").count() == 2


def test_summary_prints_report(inbox, capsys):
    assert main(["summary", inbox]) == 0
    assert "Total anomalies detected: 1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options, time", [([], "13-01-2024 08:00"), (["--strict"], "2024-01-13 08:00:00")]
)
def test_report_writes_details_and_summary_in_order(tmp_path, inbox, options, time):
    assert main(["report", inbox, str(tmp_path / "out"), *options]) == 0
    assert "".join(
        part.read_text() for part in sorted((tmp_path / "out").glob("part-*"))
    ).splitlines() == [
        "=== Detected Anomalies ===",
        f"Time: {time}",
        "Types: High Amount",
        "Reason: Transaction amount 60000.0 exceeds threshold.",
        "Transaction Details:",
        "  TransactionID: T60000",
        "  AccountID: A1",
        "  Amount: 60000.0",
        "  Merchant: Shop",
        "  TransactionType: Purchase",
        "  Location: Town",
        "-" * 50,
        "",
        "=== Summary ===",
        "Total anomalies detected: 1",
        "",
        "Anomaly type breakdown:",
        "High Amount    : 1",
    ]


def test_missing_input_returns_nonzero_exit_code(tmp_path, capsys):
    assert main(["detect", str(tmp_path / "missing.csv")]) == 1
    assert "Error processing file: " in capsys.readouterr().err
    assert (
        main(["chart-files", str(tmp_path / "missing.tsv"), str(tmp_path / "out")]) == 1
    )
    assert "Error: [PATH_NOT_FOUND]" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, job_class, rows",
    [("load", TransactionLoader, 2), ("watch", HighAmountAlerts, 1)],
)
def test_ingestion_commands_populate_target_table(
    spark, tmp_path, inbox, command, job_class, rows
):
    assert main([command, inbox, str(tmp_path / "out")]) == 0
    assert job_class(spark, str(tmp_path / "out")).result().count() == rows


def test_backfill_stops_at_end_date(spark, tmp_path, small_warehouse):
    assert (
        main(
            [
                "backfill",
                f"{small_warehouse}/raw_txns.parquet",
                str(tmp_path),
                "--through",
                "2024-01-09",
            ]
        )
        == 0
    )
    assert (
        str(DailyDetectionJob(spark, str(tmp_path)).finished_through()) == "2024-01-09"
    )


@pytest.mark.parametrize("undated", [[], ["soon"]])
def test_moving_average_accepts_single_file_with_custom_time_format(
    tmp_path, capsys, undated
):
    bars = (f"0{day}.01.2024 00:30\t1\t9\t1\t{9 - day}\t5" for day in (3, 1, 2))
    source_path = write_lines(
        tmp_path / "bars.tsv", TSV_HEADER.title(), *bars, *undated
    )
    options = ["--rows", "2", "--time-format", "dd.MM.yyyy HH:mm"]
    assert main(["moving-average", source_path, str(tmp_path / "out"), *options]) == 0
    lines = sorted(
        line
        for part in (tmp_path / "out").glob("part-*")
        for line in part.read_text().splitlines()
    )
    assert lines == [",,,,,,"] * len(undated) + [
        "2024-01-01 00:30:00,1.0,9.0,1.0,8.0,5,8.0",
        "2024-01-02 00:30:00,1.0,9.0,1.0,7.0,5,7.5",
        "2024-01-03 00:30:00,1.0,9.0,1.0,6.0,5,6.5",
    ]
    assert ("which sort first: 1" in capsys.readouterr().err) == bool(undated)


def test_chart_writes_three_tables(tmp_path, small_warehouse):
    table_paths = [
        f"{small_warehouse}/{name}.parquet" for name in ("price_bars", "bar_marks")
    ]
    assert main(["chart", *table_paths, str(tmp_path)]) == 0
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "candles",
        "levels",
        "highlights",
    }


def test_chart_files_indexes_bars_by_file_and_line_and_highlights_anomaly(
    spark, tmp_path
):
    bars = [
        f"2024-01-01 00:{59 - i}:00\t1\t3\t1\t2\t{900 if i == 12 else 5}"
        for i in range(20)
    ]
    write_lines(
        tmp_path / "in" / "EURUSD" / "week9.tsv",
        TSV_HEADER,
        *bars[:10],
        "soon\t1\t3\t1\t2\t5",
    )
    write_lines(tmp_path / "in" / "EURUSD" / "week10.tsv", TSV_HEADER, *bars[10:])
    assert main(["chart-files", str(tmp_path / "in"), str(tmp_path)]) == 0
    table_names = "candles", "levels", "highlights"
    candles_df, levels_df, highlights_df = (
        spark.read.parquet(str(tmp_path / name)) for name in table_names
    )
    assert highlights_df.select("symbol", "bar_index", "caption").collect() == [
        ("EURUSD", 12, "Volume")
    ]
    assert (
        candles_df.count(),
        candles_df.dropna(subset="axis_label").count(),
        levels_df.count(),
    ) == (20, 4, 6)


def test_queries_are_listed_and_run_by_name(small_warehouse, capsys):
    assert main(["queries"]) == 0
    assert "bar_extent" in capsys.readouterr().out
    assert main(["query", "bar_extent", small_warehouse]) == 0
    assert "max_volume" in capsys.readouterr().out
