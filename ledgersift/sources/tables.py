"""Schemas and a reader for the Parquet tables in a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

# The seven transaction fields, in source file column order.
TRANSACTION_FIELDS = (
    "txn_time",
    "transaction_id",
    "account_id",
    "amount",
    "merchant",
    "transaction_type",
    "txn_location",
)
RAW_TRANSACTION_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_FIELDS)
PARSED_AMOUNT_TRANSACTION_SCHEMA = RAW_TRANSACTION_SCHEMA.replace(
    "amount string", "amount double"
)

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
BAR_FIELDS = ("bar_time", *PRICE_FIELDS, "volume")
PRICE_SCHEMA = ", ".join(f"{name} double" for name in PRICE_FIELDS)
BAR_SCHEMA = f"bar_time timestamp_ntz, {PRICE_SCHEMA}, volume int"

SCHEMAS = {
    "raw_txns": f"row_id bigint, load_date date, {RAW_TRANSACTION_SCHEMA}",
    "txn_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "txn_corrections": f"change_id bigint, changed_at timestamp_ntz, is_delete boolean, {RAW_TRANSACTION_SCHEMA}",
    "txn_reviews": "transaction_id string, reviewed_at timestamp_ntz, is_fraud boolean",
    "price_bars": f"bar_id bigint, symbol string, {BAR_SCHEMA}",
    "bar_tsv_lines": "file_id bigint, line_no bigint, symbol string, line_text string",
    "bar_marks": f"symbol string, bar struct<{BAR_SCHEMA}>, anomaly_types array<string>, reason string",
}


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read `<warehouse>/<name>.parquet`, a file or folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse}/{name}.parquet")
