"""Parsing, validation and deduplication of raw transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.parsing import (
    finite_or_null,
    is_finite,
    parse_decimal,
    parse_transaction_time,
    remove_commas,
)
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.sieve import split_by_bloom_filter
from ledgersift.operators.versions import latest_per_key
from ledgersift.workspace import materialize


def with_parsed_amounts(raw_df: DataFrame) -> DataFrame:
    """Parse `amount` as a number, ignoring commas. Invalid or non-finite values become null."""
    return _with_decimal_amounts(raw_df).withColumn(
        "amount", finite_or_null(F.col("amount"))
    )


def with_valid_amounts(raw_df: DataFrame) -> DataFrame:
    """Parse `amount` as a number, ignoring commas, and drop rows without a finite amount."""
    return _with_decimal_amounts(raw_df).where(is_finite(F.col("amount")))


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Parse `txn_time` as a day-first timestamp. Invalid values become null."""
    return with_columns_no_pushdown(
        df, {"txn_time": parse_transaction_time(F.col("txn_time"))}
    )


def with_valid_times(df: DataFrame) -> DataFrame:
    """Parse `txn_time` as a day-first timestamp and drop rows where it is missing or invalid."""
    return with_parsed_times(df).where(F.col("txn_time").isNotNull())


def select_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest row, by arrival order, for each non-null `transaction_id`."""
    return latest_per_key(
        df.where(F.col("transaction_id").isNotNull()), ["transaction_id"], ["row_id"]
    )


def select_latest_stored_versions(df: DataFrame) -> DataFrame:
    """Like `select_latest_versions`, for input that is cheap to rescan. For most rows, only the ID is shuffled."""
    keyed_df = df.where(F.col("transaction_id").isNotNull())
    duplicate_ids = materialize(
        keyed_df.groupBy("transaction_id").count().where(F.col("count") > 1)
    )
    possible_duplicates, unique_df = split_by_bloom_filter(
        keyed_df, duplicate_ids, ["transaction_id"]
    )
    return unique_df.unionByName(select_latest_versions(possible_duplicates))


def null_id_grouping_key() -> Column:
    """Return a secondary grouping key that puts each row with a null `transaction_id` in its own group."""
    return F.when(F.col("transaction_id").isNull(), F.col("row_id"))


def deduplicate(transactions: DataFrame) -> DataFrame:
    """Keep the latest version of each transaction so that duplicates are not double-counted.

    Adds `copies`, the number of input rows for the transaction, and `amounts_differ`, whether their amounts
    vary. Rows with a null ID are all kept.
    """
    return latest_per_key(
        transactions.withColumn("_identity", null_id_grouping_key()),
        ["transaction_id", "_identity"],
        ["row_id"],
        F.count("*").alias("copies"),
        (F.min("amount") < F.max("amount")).alias("amounts_differ"),
    ).drop("_identity")


def _with_decimal_amounts(raw_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        raw_df, {"amount": parse_decimal(remove_commas(F.col("amount")))}
    )
