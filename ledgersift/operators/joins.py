"""Null-safe and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgersift.operators.columns import with_columns_no_pushdown

# A group with at least HEAVY_ROWS rows is skewed, and `join_groups` broadcasts at most MAX_SKEWED_GROUPS
# of them. Any group it shuffles unsalted is therefore small, or holds under 1/4096 of the rows.
HEAVY_ROWS = 1_000
MAX_SKEWED_GROUPS = 4_096


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The result has the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    where: Column | None = None,
) -> DataFrame:
    """Left join per-group columns from `groups_df` onto `df`, handling skewed keys.

    `groups_df` must have one row per key, with that key's row count in `size_col`. The largest groups
    are broadcast joined. Their rows need no match in the join for the remaining groups, so they are
    salted with a hash of their numeric columns, such as a row ID. If `groups_df` has no row counts, or
    may be missing a skewed key, use `count_and_join_groups`.

    `where` filters the result. Rows of the broadcast groups are filtered before the shuffle.
    """
    value_cols = [name for name in groups_df.columns if name not in keys]
    packed_df = groups_df.select(*keys, F.struct(*value_cols).alias("_group"))
    group_size = F.col("_group")[size_col]
    skewed_df = (
        packed_df.where(group_size >= HEAVY_ROWS)
        .orderBy(group_size.desc())
        .limit(MAX_SKEWED_GROUPS)
    )

    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    key_hash = F.xxhash64(*keys)
    salted_key = F.when(F.col("_heavy").isNull(), key_hash).otherwise(
        F.xxhash64(*keys, *(numeric_cols or df.columns))
    )

    prejoined_df = null_safe_join(
        df, F.broadcast(skewed_df.withColumnRenamed("_group", "_heavy")), keys, "left"
    )
    if where is not None:
        prejoined_df = (
            prejoined_df.select("*", "_heavy.*")
            .where(F.col("_heavy").isNull() | where)
            .drop(*value_cols)
        )
    # The hash is the first join key because numbers sort much faster than strings.
    joined_df = null_safe_join(
        prejoined_df.withColumn("_route", salted_key),
        packed_df.withColumn("_route", key_hash),
        ["_route", *keys],
        "left",
    )
    group = F.coalesce("_heavy", "_group")
    result_df = joined_df.select(
        *df.columns, *(group[name].alias(name) for name in value_cols)
    )
    return (
        result_df
        if where is None
        else with_columns_no_pushdown(result_df, {"_kept": where})
        .where("_kept")
        .drop("_kept")
    )


def count_and_join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Like `join_groups`, for groups not derived from `df`. Counting rows per key costs one extra scan."""
    counted_df = null_safe_join(
        df.groupBy(*keys).agg(F.count("*").alias("_weight")), groups_df, keys, "left"
    )
    return join_groups(df, counted_df, keys, "_weight", where).drop("_weight")


def with_partition_id(df: DataFrame) -> DataFrame:
    """Add each row's partition ID, which `join_groups` can use to salt rows that have no ID of their own."""
    return df.withColumn("_origin", F.spark_partition_id())
