"""What trading on a moving-average signal would have earned and risked, against simply holding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import SYMBOL_KEY
from ledgersift.bars.indicators import SLOW_MOVING_AVERAGE_ROWS, with_crossover_side
from ledgersift.operators.series import Series
from ledgersift.operators.smoothing import MOVING_AVERAGE_ROWS
from ledgersift.workspace import materialize, release


def backtest_crossovers(
    closes: DataFrame,
    fast: int = MOVING_AVERAGE_ROWS,
    slow: int = SLOW_MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Compute per-symbol log returns for going long when the `fast` average is above `slow` and short when below.

    The position starts at 0, is unchanged while the averages are equal, and takes effect on the next bar.
    Transaction costs are ignored. `max_drawdown` is the largest peak-to-trough decline in cumulative return.
    """
    crossover_series = with_crossover_side(closes, fast, slow)
    close = F.col("close_price")
    side = F.col("side")
    derived_cols = {
        "move": F.coalesce(
            F.log(close) - F.log(crossover_series.lag(close)), F.lit(0.0)
        ),
        "signal": F.when(side == "above", 1).when(side == "below", -1),
    }
    bars = materialize(
        crossover_series.with_columns(derived_cols)
        .to_frame()
        .select("symbol", "bar_time", close, *derived_cols)
    )

    signal = F.col("signal")
    position = F.coalesce("last.signal", F.lit(0))
    positions = _to_time_series(bars).with_earlier_max(
        "last", F.when(signal.isNotNull(), F.struct("bar_time", signal))
    )
    result_cols = (position * F.col("move")).alias("gain"), (signal != position).alias(
        "is_trade"
    )
    returns = materialize(
        positions.to_frame().select("symbol", "bar_time", close, *result_cols)
    )
    release(bars)

    cum_return = F.col("earned_before") + F.col("gain")
    equity_curve = (
        _to_time_series(returns)
        .with_sums({"earned_before": F.col("gain")})
        .with_earlier_max("peak", cum_return)
    )
    return (
        equity_curve.to_frame()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.count_if("is_trade").alias("trades"),
            F.sum("gain").alias("strategy_return"),
            (
                F.log(F.max_by(close, "bar_time")) - F.log(F.min_by(close, "bar_time"))
            ).alias("hold_return"),
            F.greatest(F.max(F.col("peak") - cum_return), F.lit(0.0)).alias(
                "max_drawdown"
            ),
        )
    )


def _to_time_series(bars: DataFrame) -> Series:
    return Series.of(bars, SYMBOL_KEY, ["bar_time"])
