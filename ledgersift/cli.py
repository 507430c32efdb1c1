"""The command line: `python -m ledgersift <command>`."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgersift.bars.charts import build_chart
from ledgersift.functions.parsing import BAR_TIME_FORMAT
from ledgersift.jobs.audit_trail import AuditTrail
from ledgersift.jobs.backfill import DailyDetectionJob
from ledgersift.jobs.charting import chart_bar_files, write_chart
from ledgersift.jobs.detection import (
    detect_lenient,
    detect_strict,
    report_summary,
    write_report,
)
from ledgersift.jobs.errors import reporting_errors
from ledgersift.jobs.loading import TransactionLoader
from ledgersift.jobs.moving_average import export_moving_average
from ledgersift.operators.smoothing import MOVING_AVERAGE_ROWS
from ledgersift.plans.catalog import all_queries
from ledgersift.session import build_session
from ledgersift.sources.transaction_files import BATCH_BYTES, stream_files
from ledgersift.streaming.alerts import HighAmountAlerts
from ledgersift.transactions.detector import AMOUNT_THRESHOLD, Z_THRESHOLD, Detector


def detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find and explain the anomalies in transaction CSV files."""
    with reporting_errors():
        if options.strict:
            anomalies = detect_strict(
                spark, options.source, _build_detector(options), options.refusals
            )
        else:
            anomalies = detect_lenient(spark, options.source, _build_detector(options))
        _write_or_show(anomalies, options.output)


def summary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the number of anomalies in transaction CSV files, in total and per label."""
    report_summary(spark, options.source, options.strict, _build_detector(options))


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a text report on transaction CSV files: a readable block for every anomaly, then the summary."""
    write_report(
        spark, options.source, options.target, options.strict, _build_detector(options)
    )


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the new transaction CSV files of a folder into a typed table."""
    TransactionLoader(spark, options.target).load(options.source, options.batch_bytes)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Raise high-amount alerts as transaction CSV files land in a folder."""
    job = HighAmountAlerts(spark, options.target, amount_limit=options.amount_limit)
    stream = stream_files(spark, options.source, options.batch_bytes)
    if options.every:
        job.writer(stream).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        job.catch_up(stream)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Judge the unfinished days of a Parquet table of delivered transactions."""
    DailyDetectionJob(spark, options.target).run(
        spark.read.parquet(options.source), options.through
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the versions of the transactions that held at a given time, from the folder of an audit trail."""
    _write_or_show(AuditTrail(spark, options.source).as_of(options.at), options.output)


def moving_average(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export tab-separated bar files as CSV with the moving average of the close."""
    export_moving_average(
        spark, options.source, options.target, options.rows, options.time_format
    )


def chart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the candles, grid levels and highlights for Parquet tables of bars and marks."""
    write_chart(
        build_chart(
            spark.read.parquet(options.source), spark.read.parquet(options.marks)
        ),
        options.target,
    )


def chart_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the candles, grid levels and highlights for tab-separated bar files, marking the unusual bars."""
    chart_bar_files(spark, options.source, options.target, options.time_format)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a warehouse folder."""
    _write_or_show(all_queries()[options.name](spark, options.source), options.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="ledgersift")
    choices = parser.add_subparsers(required=True, metavar="command")
    choices.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )

    commands = {}
    for run in (
        detect,
        summary,
        report,
        load,
        watch,
        backfill,
        audit,
        moving_average,
        chart,
        chart_files,
        query,
    ):
        commands[run] = choices.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        commands[run].set_defaults(run=run)

    def add(to: Sequence, *names: str, **settings) -> None:
        for run in to:
            commands[run].add_argument(*names, **settings)

    add(
        [query],
        "name",
        choices=all_queries(),
        metavar="name",
        help="see the `queries` command",
    )
    add(list(commands), "source", help="the file or folder to read")
    add([chart], "marks", help="the table of marked bars")
    add(
        [report, load, watch, backfill, moving_average, chart, chart_files],
        "target",
        help="the folder to write",
    )
    add(
        [detect, audit, query],
        "--output",
        help="a new Parquet folder for the result; else its first rows are shown",
    )
    detectors = [detect, summary, report]
    add(
        detectors,
        "--strict",
        action="store_true",
        help="refuse files with a bad line; use signed scores",
    )
    add(
        [detect],
        "--refusals",
        help="a new Parquet folder for the files that --strict refuses",
    )
    add(detectors, "--z-limit", type=float, default=Z_THRESHOLD)
    add([*detectors, watch], "--amount-limit", type=float, default=AMOUNT_THRESHOLD)
    add(
        [load, watch],
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="commit files of about this size together",
    )
    add([watch], "--every", help="keep running and look this often, as in '30 seconds'")
    add(
        [backfill],
        "--through",
        type=date.fromisoformat,
        required=True,
        help="the last day to judge",
    )
    add(
        [audit],
        "--at",
        type=datetime.fromisoformat,
        required=True,
        help="a time such as 2024-03-01T12:00",
    )
    add([moving_average], "--rows", type=int, default=MOVING_AVERAGE_ROWS)
    add(
        [moving_average, chart_files],
        "--time-format",
        default=BAR_TIME_FORMAT,
        help="a Spark datetime pattern",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    if options.run is None:
        for name, plan in sorted(all_queries().items()):
            print(f"{name:32}{plan.__doc__}")
        return 0
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (PySparkException, Py4JJavaError, OSError, ValueError) as failure:
        print(f"ledgersift: {failure}", file=sys.stderr)
        return 1
    return 0


def _build_detector(options: argparse.Namespace) -> Detector:
    return Detector(options.z_limit, options.amount_limit, population=options.strict)


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=120)
