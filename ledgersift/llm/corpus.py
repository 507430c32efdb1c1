"""Document keys, and helpers for joining operator results back to the input rows.

Ids may be null or duplicated, so documents use the composite key `doc`: the id and a hash of the text.
Rows with the same key are one document and get the same result. Documents sort by id, nulls first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
DOC_FIELD_DDL = f"doc {DOC_TYPE}"


def texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the `doc` key, `text` and `extra_columns` for every row. Null text becomes an empty string."""
    text = F.coalesce("text", F.lit(""))
    # Cast the fields to nullable to match the stored schema. Otherwise a join would add the cast and shuffle again.
    doc_key = F.struct("doc_id", F.xxhash64(text)).cast(DOC_TYPE)
    return documents.select(
        doc_key.alias("doc"), F.make_valid_utf8(text).alias("text"), *extra_columns
    )


def wrap_rows_with_doc_key(documents: DataFrame) -> DataFrame:
    """Return each row's `doc` key, with its columns nested in a `row` struct to avoid name collisions."""
    return texts(documents, F.struct("*").alias("row")).drop("text")


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` against `rejected` on the `doc` key, returning the remaining rows unchanged."""
    return (
        wrap_rows_with_doc_key(documents)
        .join(rejected.select("doc").distinct(), "doc", "left_anti")
        .select("row.*")
    )
