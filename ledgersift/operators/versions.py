"""Deduplicate rows by key, keeping the latest or earliest version."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, with any `extra_aggs` computed over all rows for that key.

    Uses an aggregation instead of a window, so each task shuffles one candidate per key regardless of
    the number of versions. The `order_by` columns must be non-null, and tied rows must be exact duplicates.
    """
    return _select_row_per_key(F.max_by, df, keys, order_by, extra_aggs)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`. See `latest_per_key` for details and requirements."""
    return _select_row_per_key(F.min_by, df, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    value_aggs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    deduplicated_df = df.groupBy(*keys).agg(*value_aggs, *extra_aggs)
    return deduplicated_df.select(
        *df.columns, *deduplicated_df.columns[len(df.columns) :]
    )
