"""Human-readable reports of detected anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.formatting import format_amount

# Line templates for the summary report.
TOTAL_LABEL = "Total"
TOTAL_LINE_TEMPLATE = "Total anomalies detected: %d"
LABEL_LINE_TEMPLATE = "%-15s: %d"

# Line templates for a single anomaly's detail block.
DETAIL_LINE_TEMPLATES = (
    "Time: %s",
    "Types: %s",
    "Reason: %s",
    "Transaction Details:",
    "  TransactionID: %s",
    "  AccountID: %s",
    "  Amount: %s",
    "  Merchant: %s",
    "  TransactionType: %s",
    "  Location: %s",
    "-" * 50,
)


def total(anomalies: DataFrame) -> DataFrame:
    """Return a single row with the anomaly count, which is 0 for empty input."""
    return anomalies.agg(F.count("*").alias("anomalies"))


def explode_by_label(anomalies: DataFrame) -> DataFrame:
    """Explode `anomaly_types` into one row per anomaly and `label`."""
    return anomalies.withColumn("label", F.explode("anomaly_types"))


def count_by_label(anomalies: DataFrame) -> DataFrame:
    """Return the count and report line for each label present. An anomaly counts under each of its labels."""
    counts = (
        explode_by_label(anomalies)
        .groupBy("label")
        .agg(F.count("*").alias("anomalies"))
    )
    return counts.withColumn("report_line", _format_label_line())


def summary(anomalies: DataFrame) -> DataFrame:
    """Return the `count_by_label` rows plus a total row, computed in a single pass over the anomalies."""
    with_total_label = anomalies.withColumn(
        "anomaly_types", F.array_append("anomaly_types", TOTAL_LABEL)
    )
    label_rows = explode_by_label(with_total_label).select(
        "label", F.lit(1).alias("anomalies")
    )
    zero_total_row = anomalies.sparkSession.range(1, numPartitions=1).select(
        F.lit(TOTAL_LABEL), F.lit(0)
    )
    counts = (
        label_rows.union(zero_total_row)
        .groupBy("label")
        .agg(F.sum("anomalies").alias("anomalies"))
    )
    total_line = F.when(
        F.col("label") == TOTAL_LABEL, F.format_string(TOTAL_LINE_TEMPLATE, "anomalies")
    )
    return counts.withColumn("report_line", total_line.otherwise(_format_label_line()))


def format_anomaly_detail() -> Column:
    """Format a flattened anomaly row as a detail block. Missing values are rendered as `null`."""
    return F.format_string(
        "\n".join(DETAIL_LINE_TEMPLATES),
        F.col("txn_time").cast("string"),
        F.array_join("anomaly_types", ", "),
        "reason",
        "transaction_id",
        "account_id",
        format_amount(F.col("amount")),
        "merchant",
        "transaction_type",
        "txn_location",
    )


def _format_label_line() -> Column:
    return F.format_string(LABEL_LINE_TEMPLATE, "label", "anomalies")
