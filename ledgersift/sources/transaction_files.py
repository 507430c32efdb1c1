"""Readers for transaction CSV files. The header is ignored and the seven fields are read by position.

Every reader accepts a file or a folder, which is read recursively.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.parsing import parse_strict_amount, parse_transaction_time
from ledgersift.sources.tables import TRANSACTION_FIELDS, RAW_TRANSACTION_SCHEMA
from ledgersift.sources.text_files import (
    ParsedFiles,
    is_blank,
    get_header_value,
    read_lines,
)

SHORT_LINE_ERROR = "fewer than seven fields"
INVALID_TIME_ERROR = "invalid time"
INVALID_AMOUNT_ERROR = "invalid amount"

# Approximate size limit for a micro-batch of whole files, so a backlog is processed over several commits.
BATCH_BYTES = 64 << 30

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}

# Matches six unquoted commas. The CSV parser alone cannot distinguish a missing field from an empty one.
_SEVEN_FIELDS_PATTERN = r'^(?:(?:"[^"]*+")*+[^,]*+,){6}'
_MAX_EXCERPT_LENGTH = 200


@dataclass(frozen=True)
class StrictLoad:
    """Typed `transactions` from accepted files, and a `(file, message)` row in `refused` for each rejected file."""

    transactions: DataFrame
    refused: DataFrame


def read_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven fields as strings. Empty and missing fields are null; extra fields are ignored."""
    return parse_lenient(read_lines(spark.read, path)).drop("source_file")


def stream_files(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of files arriving under `folder`. Pass each micro-batch to `parse_lenient`."""
    return read_lines(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes), folder
    )


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Parse the lines of whole files into seven string fields and `source_file`, skipping headers and blank lines."""
    parsed = ParsedFiles.of(
        lines,
        lambda df: _with_fields(df).withColumn(
            "is_blank", is_blank(F.col("line_text"))
        ),
    )
    records = parsed.data_lines(parsed.summarize()).where(~F.col("is_blank"))
    return records.select(*TRANSACTION_FIELDS, F.col("file").alias("source_file"))


def parse_strict(lines: DataFrame) -> DataFrame:
    """Add the seven typed fields parsed from `line_text`, and `fault`: the first validation error, or null."""
    typed = _with_fields(lines).withColumns(
        {
            "txn_time": parse_transaction_time(F.col("txn_time")),
            "amount": parse_strict_amount(F.col("amount")),
        }
    )
    error = (
        F.when(~F.col("line_text").rlike(_SEVEN_FIELDS_PATTERN), SHORT_LINE_ERROR)
        .when(F.col("txn_time").isNull(), INVALID_TIME_ERROR)
        .when(F.col("amount").isNull(), INVALID_AMOUNT_ERROR)
    )
    return typed.withColumn("fault", error)


def read_strict(spark: SparkSession, path: str) -> StrictLoad:
    """Read typed transactions, rejecting any file with missing fields, an invalid time or an invalid amount."""
    line_error = F.concat(
        "fault",
        F.lit(" in line '"),
        F.substring("line_text", 1, _MAX_EXCERPT_LENGTH),
        F.lit("'"),
    )
    parsed = ParsedFiles.of(
        read_lines(spark.read, path),
        lambda lines: parse_strict(lines).withColumn("fault", line_error),
    )
    is_invalid = F.col("fault").isNotNull()
    files = parsed.summarize(
        (F.count("fault") - get_header_value(is_invalid).cast("int")).alias(
            "bad_lines"
        ),
        F.max_by("fault", F.when(is_invalid, F.struct("block", "line_id"))).alias(
            "last_fault"
        ),
    )
    message = F.format_string(
        "%s: %s (bad lines: %d)", "file", "last_fault", "bad_lines"
    ).alias("message")
    accepted = parsed.data_lines(files.drop("last_fault")).where(
        F.col("bad_lines") == 0
    )
    return StrictLoad(
        accepted.select(*TRANSACTION_FIELDS),
        files.where(F.col("bad_lines") > 0).select("file", message),
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    parsed = lines.withColumn(
        "_fields", F.from_csv("line_text", RAW_TRANSACTION_SCHEMA, _CSV_OPTIONS)
    )
    return parsed.select(*lines.columns, "_fields.*")
