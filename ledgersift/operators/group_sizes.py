"""Separates groups that fit in a single task from those that need distributed processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import MAX_SKEWED_GROUPS, join_groups, null_safe_join
from ledgersift.workspace import materialize

# Maximum rows per group that may be collected in memory: under 1 MB per numeric column.
SMALL_GROUP = 100_000


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most `max_rows` rows, and the rest materialized (None if there are none)."""
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_groups_df = materialize(sizes_df.where(F.col("_rows") > max_rows))
    num_large_groups = large_groups_df.count()
    if not num_large_groups:
        return df, None
    if num_large_groups <= MAX_SKEWED_GROUPS:
        joined_df = null_safe_join(df, F.broadcast(large_groups_df), keys, "left")
    else:
        joined_df = join_groups(df, large_groups_df, keys, "_rows")
    is_large = F.col("_rows").isNotNull()
    return joined_df.where(~is_large).drop("_rows"), materialize(
        joined_df.where(is_large).drop("_rows")
    )
