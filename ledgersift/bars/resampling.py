"""Resample bars to longer timeframes, forward-fill gaps, and aggregate transactions into candles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import SYMBOL_KEY
from ledgersift.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    to_minute_index,
    from_minute_index,
    period_start,
    int_divide,
)
from ledgersift.operators.series import Series
from ledgersift.operators.smoothing import MOVING_AVERAGE_ROWS, with_moving_average
from ledgersift.workspace import materialize

SLOT_MINUTES = 30
TIMEFRAMES = {"4h": 4 * HOUR, "day": DAY, "week": WEEK}


def ohlcv_aggregates(order_col: str) -> list[Column]:
    """Return aggregate expressions that merge bars into one candle, taking open and close by `order_col`."""
    return [
        F.min_by("open_price", order_col).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_col).alias("close_price"),
        F.sum("volume").alias("volume"),
    ]


def resample(bars: DataFrame, timeframes: Mapping[str, int] = TIMEFRAMES) -> DataFrame:
    """Resample bars to each timeframe (name to length in minutes). Bars must be unique per symbol and timestamp."""
    timeframe_map = F.create_map(
        *(F.lit(item) for timeframe in timeframes.items() for item in timeframe)
    )
    exploded = bars.select("*", F.explode(timeframe_map).alias("timeframe", "minutes"))
    start = period_start(F.col("bar_time"), F.col("minutes")).alias("period_start")
    return exploded.groupBy("symbol", "timeframe", start).agg(
        *ohlcv_aggregates("bar_time"), F.count("*").alias("bars")
    )


def fill_gaps(
    closes: DataFrame,
    slot_minutes: int = SLOT_MINUTES,
    max_gap_minutes: int = DAY,
    window_size: int = MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Resample closes to fixed time slots and add a moving average over the last `window_size` slots.

    Each slot takes its latest close. Empty slots are forward-filled if the surrounding slots start at most
    `max_gap_minutes` apart; longer gaps, such as weekends, are not filled.
    """
    slot, offset = F.col("slot"), F.col("slots_back")
    slot_closes = closes.groupBy(
        "symbol",
        int_divide(to_minute_index(F.col("bar_time")), slot_minutes).alias("slot"),
    ).agg(F.max_by("close_price", "bar_time").alias("close_price"))
    series = Series.of(
        materialize(slot_closes), SYMBOL_KEY, ["slot"], lookback=window_size
    )
    gap = slot - series.lag(slot)
    fill_count = F.when(gap * slot_minutes <= max_gap_minutes, gap - 1).otherwise(0)
    close = F.when(offset > 0, F.col("last_close")).otherwise(F.col("close_price"))
    # Explode each populated slot into itself and the preceding gap, keeping the new rows in the same chunk.
    grid = (
        series.with_columns(
            {"to_fill": fill_count, "last_close": series.lag("close_price")}
        )
        .with_columns({"slots_back": F.explode(F.sequence(F.lit(0), "to_fill"))})
        .with_columns({"slot": slot - offset, "close_price": close})
        .with_columns(
            {
                "moving_avg": F.avg("close_price").over(
                    series.window.rangeBetween(1 - window_size, 0)
                )
            }
        )
    )
    return grid.to_frame().select(
        "symbol",
        from_minute_index(slot * slot_minutes).alias("slot_start"),
        "close_price",
        (offset > 0).alias("is_filled"),
        "moving_avg",
    )


def build_transaction_candles(
    transactions: DataFrame, slot_minutes: int = SLOT_MINUTES
) -> DataFrame:
    """Aggregate amounts into candles per transaction type and time slot, with a moving average of the close."""
    sort_key = F.struct("txn_time", "row_id")
    candles = transactions.groupBy(
        "transaction_type",
        period_start(F.col("txn_time"), slot_minutes).alias("bar_time"),
    ).agg(
        F.min_by("amount", sort_key).alias("open_amount"),
        F.max("amount").alias("high_amount"),
        F.min("amount").alias("low_amount"),
        F.max_by("amount", sort_key).alias("close_amount"),
        F.count("*").alias("volume"),
    )
    return with_moving_average(
        materialize(candles), ["transaction_type"], ["bar_time"], "close_amount"
    )
