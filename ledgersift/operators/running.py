"""Cumulative statistics over pre-aggregated rows."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgersift.functions.moments import Moments


def with_cumulative_moments(
    summaries_df: DataFrame,
    moments: Moments,
    window: WindowSpec,
    prefix: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add the cumulative merge of each row's `moments` over `window`, including the current row if `inclusive`.

    Each row adds a non-negative increment to the running `squares`, which avoids catastrophic
    cancellation. The cost is linear in the length of the window.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    increment = moments.squares + moments.separation(
        F.sum(moments.count).over(preceding), F.sum(moments.total).over(preceding)
    )
    frame = window.rowsBetween(Window.unboundedPreceding, 0) if inclusive else preceding
    cumulative = Moments(
        F.sum(moments.count).over(frame),
        F.sum(moments.total).over(frame),
        F.sum("_step").over(frame),
        F.min(moments.low).over(frame),
        F.max(moments.high).over(frame),
    )
    return summaries_df.withColumn("_step", increment).select(
        *summaries_df.columns, *cumulative.aliased(prefix)
    )
