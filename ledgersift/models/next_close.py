"""Next-close forecast for each instrument, evaluated against a moving-average baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import SYMBOL_KEY
from ledgersift.functions.clock import int_divide
from ledgersift.operators.joins import join_groups
from ledgersift.operators.series import Series
from ledgersift.operators.smoothing import MOVING_AVERAGE_ROWS
from ledgersift.workspace import materialize


def fit_and_evaluate(
    closes_df: DataFrame, training_percent: int = 80, min_examples: int = 20
) -> DataFrame:
    """Fit a least-squares AR(1) model of log returns per symbol and report its RMSE on held-out bars.

    Every bar with three preceding bars is an example. The earliest `training_percent` of them form the
    training set. The rest are used to compare the forecast close with the mean of the three previous closes.
    """
    close = F.col("close_price")
    warm_up = MOVING_AVERAGE_ROWS
    series = Series.of(closes_df, SYMBOL_KEY, ["bar_time"], lookback=warm_up)
    lagged = series.with_columns(
        {
            "last_close": series.lag(close),
            "last_return": F.log(series.lag(close) / series.lag(close, 2)),
            "next_return": F.log(close / series.lag(close)),
            "moving_avg": F.avg(close).over(series.frame(-warm_up, -1)),
        }
    ).with_position("position", "length")
    is_training = F.col("position") - warm_up < int_divide(
        (F.col("length") - warm_up) * training_percent, 100
    )
    examples_df = materialize(
        lagged.to_frame()
        .where(F.col("position") >= warm_up)
        .withColumn("trains", is_training)
    )

    coefficients_df = (
        examples_df.where("trains")
        .groupBy("symbol")
        .agg(
            F.regr_slope("next_return", "last_return").alias("slope"),
            F.regr_intercept("next_return", "last_return").alias("intercept"),
            F.when(F.min("last_return") < F.max("last_return"), F.count("*")).alias(
                "examples"
            ),
        )
        .where(F.col("examples") >= min_examples)
    )
    forecast = F.col("last_close") * F.exp(
        F.col("intercept") + F.col("slope") * F.col("last_return")
    )
    return (
        join_groups(
            examples_df.where(~F.col("trains")), coefficients_df, SYMBOL_KEY, "examples"
        )
        .where(F.col("examples").isNotNull())
        .groupBy("symbol")
        .agg(
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            F.count("*").alias("test_count"),
            _root_mean_square(forecast - close).alias("model_rmse"),
            _root_mean_square(F.col("moving_avg") - close).alias("moving_avg_rmse"),
        )
    )


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))
