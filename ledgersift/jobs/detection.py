"""Detects anomalies in transaction files and produces explanations, a summary and a text report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.jobs.errors import report_error, reporting_errors
from ledgersift.operators.joins import with_partition_id
from ledgersift.sources.transaction_files import read_lenient, read_strict
from ledgersift.transactions import reports
from ledgersift.transactions.cleaning import with_valid_amounts
from ledgersift.transactions.detector import (
    POPULATION_DETECTOR,
    SAMPLE_DETECTOR,
    Detector,
    to_flat_records,
    to_nested_records,
)
from ledgersift.workspace import materialize

PRINTED_REFUSALS = 1_000

# Report section headings.
ANOMALIES_HEADING = "=== Detected Anomalies ==="
SUMMARY_HEADING = "=== Summary ==="
BREAKDOWN_HEADING = "Anomaly type breakdown:"


def detect_lenient(
    spark: SparkSession, path: str, detector: Detector = SAMPLE_DETECTOR
) -> DataFrame:
    """Return flat anomaly records for the CSV files at `path`. Rows without a valid amount are dropped first."""
    return to_flat_records(
        detector.detect(
            with_partition_id(with_valid_amounts(read_lenient(spark, path)))
        )
    )


def detect_strict(
    spark: SparkSession,
    path: str,
    detector: Detector = POPULATION_DETECTOR,
    refusals_folder: str | None = None,
) -> DataFrame:
    """Return nested anomaly records for the CSV files at `path`, rejecting any file with a malformed line.

    Up to `PRINTED_REFUSALS` rejected files are reported to stderr. The full list is written to
    `refusals_folder`, a new Parquet folder, if one is given.
    """
    load_result = read_strict(spark, path)
    if refusals_folder:
        load_result.refused.write.parquet(refusals_folder)
    rejections = load_result.refused.take(PRINTED_REFUSALS + 1)
    for rejection in rejections[:PRINTED_REFUSALS]:
        report_error(rejection.message)
    if len(rejections) > PRINTED_REFUSALS:
        hint = (
            f"see {refusals_folder}"
            if refusals_folder
            else "name a folder for refusals to get them all"
        )
        report_error(f"{load_result.refused.count()} files were refused; {hint}")
    return to_nested_records(
        detector.detect(with_partition_id(load_result.transactions))
    )


def report_summary(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    detector: Detector | None = None,
) -> DataFrame:
    """Run a detector on the files at `path`, then print and return the total and per-label anomaly counts.

    Errors reading the input are reported to stderr and re-raised.
    """
    with reporting_errors():
        summary_df, summary_text = _summarize(
            _detect_flat_anomalies(spark, path, strict, detector)
        )
    print(summary_text)
    return summary_df


def write_report(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    detector: Detector | None = None,
) -> DataFrame:
    """Write formatted details for each anomaly in the files at `source`, then the summary, and return the details.

    `target` is a new folder whose text files make up the report when read in filename order.
    Errors reading the input are reported to stderr and re-raised.
    """

    def build_section(text: str) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.lit(text))

    with reporting_errors():
        detected_df = _detect_flat_anomalies(spark, source, strict, detector)
        anomalies = materialize(
            detected_df.select(
                "anomaly_types", reports.format_anomaly_detail().alias("report")
            )
        )
    _, summary_text = _summarize(anomalies)
    details = anomalies.select("report")
    build_section(ANOMALIES_HEADING).union(details).union(
        build_section(f"\n{summary_text}")
    ).write.text(target)
    print(summary_text)
    return details


def _detect_flat_anomalies(
    spark: SparkSession, path: str, strict: bool, detector: Detector | None
) -> DataFrame:
    detector = detector or Detector(population=strict)
    if strict:
        return detect_strict(spark, path, detector).select(
            "data.*", "anomaly_types", "reason"
        )
    return detect_lenient(spark, path, detector)


def _summarize(anomalies: DataFrame) -> tuple[DataFrame, str]:
    """Return the summary (one row per rule plus a total) as a DataFrame and as text."""
    summary = reports.summary(anomalies).toArrow()
    lines_by_label = {row["label"]: row["report_line"] for row in summary.to_pylist()}
    report_lines = [
        SUMMARY_HEADING,
        lines_by_label.pop(reports.TOTAL_LABEL),
        "",
        BREAKDOWN_HEADING,
        *map(lines_by_label.get, sorted(lines_by_label)),
    ]
    return anomalies.sparkSession.createDataFrame(summary), "\n".join(report_lines)
