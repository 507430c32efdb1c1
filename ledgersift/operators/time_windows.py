"""Sliding time window aggregations over minute-aligned timestamps.

Rows are pre-aggregated by key and minute, then partitioned into time blocks as long as the window.
Each block holds at most two rows per key and minute, regardless of key skew. Only expanding
frames are used, because Spark recomputes a sliding frame from scratch for every row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.clock import to_minute_index, int_divide
from ledgersift.functions.moments import Moments
from ledgersift.operators.running import with_cumulative_moments


def window_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, Column],
    before: int,
    after: int,
    output_filter: Column | None = None,
) -> DataFrame:
    """Compute `sums` per key and timestamp, from `before` minutes earlier to `after` minutes later.

    Both bounds are inclusive. Each sum is the difference of two cumulative sums, which suits counts and
    values of similar magnitude. If `output_filter` is given, only timestamps with a matching row are returned.
    """
    block_size = before + after + 1
    minute = F.col("_minute")
    in_output = F.lit(True) if output_filter is None else F.max(output_filter)
    exploded_df = (
        df.groupBy(*keys, time_col)
        .agg(
            in_output.alias("_wanted"),
            *(F.sum(expr).alias(name) for name, expr in sums.items())
        )
        .withColumn("_minute", to_minute_index(F.col(time_col)))
        .withColumn(
            "_block",
            F.explode(
                F.sequence(
                    int_divide(minute - after, block_size),
                    int_divide(minute + before, block_size),
                )
            ),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_minute")
    up_to_end = block_window.rangeBetween(Window.unboundedPreceding, after)
    up_to_start = block_window.rangeBetween(Window.unboundedPreceding, -before - 1)
    summed_df = exploded_df.withColumns(
        {
            name: F.sum(name).over(up_to_end)
            - F.coalesce(F.sum(name).over(up_to_start), F.lit(0))
            for name in sums
        }
    )
    is_own_block = F.col("_block") == int_divide(minute, block_size)
    return summed_df.where(is_own_block & F.col("_wanted")).select(
        *keys, time_col, *sums
    )


def trailing_moments(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, minutes: int
) -> DataFrame:
    """Compute `Moments` of `value_col` per key and timestamp, for that `minute` and the `trailing` window before it.

    A window spans a prefix of the current block and a suffix of the previous one. The two parts are
    accumulated in opposite directions and merged, so a very large value causes no residual rounding
    error once it has left the window.
    """
    # Replicate each minute into the next block, at the last minute whose trailing window includes it.
    is_replica = F.col("_is_echo")
    replicated_df = (
        df.groupBy(*keys, time_col)
        .agg(*Moments.of(value_col).aliased("minute"))
        .withColumn("_at", to_minute_index(F.col(time_col)))
        .withColumn("_is_echo", F.explode(F.lit([False, True])))
        .withColumn("_at", F.col("_at") + is_replica.cast("int") * minutes)
        .withColumn("_block", int_divide(F.col("_at"), minutes))
    )
    block_window = Window.partitionBy(*keys, "_block")
    ascending = block_window.orderBy("_at", "_is_echo")
    descending = block_window.orderBy(F.desc("_at"), F.desc("_is_echo"))
    moments = Moments.named("minute")
    tail_df = with_cumulative_moments(
        replicated_df, moments.where(is_replica), descending, "_tail", inclusive=False
    )
    head_tail_df = with_cumulative_moments(
        tail_df.where(~is_replica), moments, ascending, "_head", inclusive=False
    )
    trailing = Moments.named("_tail").merge(Moments.named("_head"))
    return head_tail_df.select(
        *keys, time_col, *Moments.names("minute"), *trailing.aliased("trailing")
    )
