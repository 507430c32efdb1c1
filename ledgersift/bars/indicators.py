"""Moving averages of the close price and the signals derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import SYMBOL_KEY, with_finite_prices
from ledgersift.operators.rules import TIE_MARGIN, exceeds
from ledgersift.operators.series import Series
from ledgersift.operators.smoothing import (
    MOVING_AVERAGE_ROWS,
    with_exponential_averages,
    with_moving_average,
)
from ledgersift.transactions.detector import Z_THRESHOLD
from ledgersift.workspace import materialize

FEED_ORDER = ("bar_time", "bar_id")
PREVIEW_ROWS = 20
SLOW_MOVING_AVERAGE_ROWS = 24

# Relative tolerance within which two averages are considered equal.
EQUALITY_TOLERANCE = 1e-9


def compute_moving_averages(
    bars: DataFrame, window_size: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Add the moving average of finite closes to every bar, including duplicates and bars with null timestamps."""
    return with_moving_average(
        with_finite_prices(bars), SYMBOL_KEY, FEED_ORDER, "close_price", window_size
    )


def preview_moving_averages(
    bars: DataFrame,
    num_rows: int = PREVIEW_ROWS,
    window_size: int = MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Return the first `num_rows` rows per symbol of `compute_moving_averages` without computing the rest.

    Spark applies the row limit within each task before the shuffle.
    """
    window = Window.partitionBy("symbol").orderBy(*FEED_ORDER)
    numbered = with_finite_prices(bars).withColumn(
        "row_no", F.row_number().over(window)
    )
    moving_avg = F.avg("close_price").over(window.rowsBetween(1 - window_size, 0))
    return numbered.where(F.col("row_no") <= num_rows).select(
        "symbol",
        "row_no",
        "bar_id",
        "bar_time",
        "close_price",
        moving_avg.alias("moving_avg"),
    )


def compute_emas(closes: DataFrame, spans: tuple[int, ...] = (3, 48)) -> DataFrame:
    """Add an exponential moving average of the close, `ema_<span>`, for each span."""
    spans_by_col = {f"ema_{span}": span for span in spans}
    return with_exponential_averages(
        closes, SYMBOL_KEY, ["bar_time"], "close_price", spans_by_col
    )


def with_crossover_side(closes: DataFrame, fast: int, slow: int) -> Series:
    """Add `fast` and `slow` moving averages and a `side` column indicating whether fast is above or below slow.

    `side` is null when the averages are equal or the slow window is not yet full.
    """
    series = Series.of(closes, SYMBOL_KEY, ["bar_time"], lookback=slow)
    is_window_full = series.lag("close_price", slow - 1).isNotNull()
    averages = series.with_columns(
        {
            "fast_avg": F.avg("close_price").over(series.frame(1 - fast)),
            "slow_avg": F.when(
                is_window_full, F.avg("close_price").over(series.frame(1 - slow))
            ),
        }
    )
    spread = F.col("fast_avg") - F.col("slow_avg")
    tolerance = EQUALITY_TOLERANCE * F.col("slow_avg")
    return averages.with_columns(
        {"side": F.when(spread > tolerance, "above").when(spread < -tolerance, "below")}
    )


def detect_crossovers(
    closes: DataFrame,
    fast: int = MOVING_AVERAGE_ROWS,
    slow: int = SLOW_MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Return the bars where the `fast` moving average crosses the `slow` one, skipping bars with a null `side`."""
    # The averages can stay equal for any number of bars, so find runs of the same side first, then compare them.
    crossover_series = with_crossover_side(closes, fast, slow)
    side = F.col("side")
    bars = crossover_series.with_columns(
        {"side_before": crossover_series.lag("side")}
    ).to_frame()
    run_starts = bars.where(side.isNotNull() & ~side.eqNullSafe(F.col("side_before")))
    runs = Series.of(materialize(run_starts), SYMBOL_KEY, ["bar_time"], lookback=1)
    lagged_runs = runs.with_columns({"side_before": runs.lag("side")}).to_frame()
    return lagged_runs.where(side != F.col("side_before")).select(
        "symbol", "bar_time", "side", "fast_avg", "slow_avg"
    )


def detect_band_breakouts(
    closes: DataFrame, window_size: int = 20, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return closes more than `z_threshold` standard deviations from the mean of the previous `window_size` closes."""
    series = Series.of(closes, SYMBOL_KEY, ["bar_time"], lookback=window_size)
    trailing_window = series.frame(-window_size, -1)
    is_window_full = series.lag("close_price", window_size).isNotNull()
    rolling_stats = series.with_columns(
        {
            "moving_avg": F.avg("close_price").over(trailing_window),
            # Spark computes stddev incrementally, so constant closes give exactly 0 and a null z-score.
            "moving_deviation": F.when(
                is_window_full, F.stddev_samp("close_price").over(trailing_window)
            ),
        }
    )
    score = F.try_divide(
        F.col("close_price") - F.col("moving_avg"), F.col("moving_deviation")
    )
    return (
        rolling_stats.to_frame()
        .withColumn("zscore", score)
        .where(exceeds(F.abs("zscore"), z_threshold, TIE_MARGIN))
    )
