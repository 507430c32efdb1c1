"""Data quality checks for invalid, late-arriving and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.sources.transaction_files import (
    INVALID_AMOUNT_ERROR,
    INVALID_TIME_ERROR,
    SHORT_LINE_ERROR,
    parse_strict,
)
from ledgersift.transactions.cleaning import with_parsed_amounts, with_parsed_times


def validate_files(lines: DataFrame) -> DataFrame:
    """Report whether each file of `(file_id, line_no, line_text)` rows passes strict parsing, with error counts.

    The header is not validated. Each invalid line is counted once, under its first error.
    """
    is_data = F.col("line_no") > 1
    validated = parse_strict(lines).select(
        "file_id", "line_no", F.when(is_data, F.col("fault")).alias("fault")
    )
    error = F.col("fault")
    file_stats = validated.groupBy("file_id").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(error == SHORT_LINE_ERROR).alias("short_lines"),
        F.count_if(error == INVALID_TIME_ERROR).alias("bad_times"),
        F.count_if(error == INVALID_AMOUNT_ERROR).alias("bad_amounts"),
        F.min(F.when(error.isNotNull(), F.col("line_no"))).alias("first_bad_line"),
    )
    return file_stats.withColumn("accepted", F.col("first_bad_line").isNull())


def compute_delivery_quality(raw: DataFrame) -> DataFrame:
    """Count unparseable, late-arriving, future-dated, null-account and redelivered rows per load date."""
    parsed = with_parsed_times(with_parsed_amounts(raw))
    txn_date = F.col("txn_time").cast("date")
    daily_stats = parsed.groupBy("load_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("amount")).alias("invalid_amounts"),
        F.count_if(F.isnull("txn_time")).alias("invalid_times"),
        F.count_if(txn_date < F.col("load_date")).alias("late_rows"),
        F.count_if(txn_date > F.col("load_date")).alias("future_rows"),
        F.count_if(F.isnull("account_id")).alias("null_accounts"),
        F.count("transaction_id").alias("identified"),
    )
    # Every row with a transaction ID is either the first occurrence of that ID or a redelivery.
    first_seen_counts = (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min_by("load_date", "row_id").alias("load_date"))
        .groupBy("load_date")
        .agg(F.count("*").alias("firsts"))
    )
    redelivered_count = F.col("identified") - F.coalesce("firsts", F.lit(0))
    joined = daily_stats.join(first_seen_counts, "load_date", "left")
    return joined.withColumn("resent_rows", redelivered_count).drop(
        "identified", "firsts"
    )


def find_account_misspellings(raw: DataFrame) -> DataFrame:
    """Find account IDs that differ from a more common ID only in case or padding, and so do not share its baseline."""
    id_variants = (
        raw.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("tidy_id", F.upper(F.trim("account_id")))
    )
    canonical_ids = id_variants.groupBy("tidy_id").agg(
        F.min_by("account_id", F.struct(-F.col("row_count"), "account_id")).alias(
            "usual_id"
        ),
        F.max("row_count").alias("usual_row_count"),
    )
    return (
        id_variants.join(canonical_ids, "tidy_id")
        .where(F.col("account_id") != F.col("usual_id"))
        .drop("tidy_id")
    )
