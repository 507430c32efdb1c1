"""Data quality metrics for bar feed issues that distort moving averages or charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import BAR_KEY, SYMBOL_KEY, is_complete
from ledgersift.functions.clock import seconds_between
from ledgersift.operators.series import Series
from ledgersift.sources.tables import PRICE_FIELDS


def compute_feed_quality(bars: DataFrame) -> DataFrame:
    """Count incomplete, inconsistent, duplicate and late-arriving bars per symbol, and find the longest time gap."""
    bar_time = F.col("bar_time")
    is_inconsistent = (
        (F.least(*PRICE_FIELDS) <= 0)
        | (F.col("volume") < 0)
        | (F.greatest("open_price", "close_price") > F.col("high_price"))
        | (F.least("open_price", "close_price") < F.col("low_price"))
    )
    flagged = bars.select(
        *BAR_KEY,
        "bar_id",
        is_complete().alias("is_complete"),
        is_inconsistent.alias("is_impossible")
    )
    arrivals = (
        Series.of(flagged, SYMBOL_KEY, ["bar_id"])
        .with_earlier_max("newest_before", bar_time)
        .to_frame()
    )
    issue_counts = arrivals.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("is_complete")).alias("incomplete"),
        F.count_if(F.col("is_complete") & F.col("is_impossible")).alias("inconsistent"),
        F.count_if(bar_time < F.col("newest_before")).alias("late_rows"),
    )

    time_series = Series.of(
        flagged.where(bar_time.isNotNull()),
        SYMBOL_KEY,
        ["bar_time", "bar_id"],
        lookback=1,
    )
    lagged = time_series.with_columns(
        {"time_before": time_series.lag(bar_time)}
    ).to_frame()
    gap_stats = lagged.groupBy("symbol").agg(
        F.count_if(bar_time == F.col("time_before")).alias("repeated_times"),
        F.max(
            F.when(
                bar_time > F.col("time_before"),
                seconds_between(F.col("time_before"), bar_time),
            )
        ).alias("longest"),
    )
    return issue_counts.join(gap_stats, "symbol", "left").select(
        "symbol",
        "row_count",
        "incomplete",
        "inconsistent",
        F.coalesce("repeated_times", F.lit(0)).alias("repeated_times"),
        "late_rows",
        F.col("longest").alias("longest_gap_seconds"),
    )
