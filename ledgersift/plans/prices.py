"""Moving average, trading signal and resampling queries for the bar feed."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bars import indicators, resampling
from ledgersift.bars.anomalies import detect_anomalous_bars
from ledgersift.bars.backtest import backtest_crossovers
from ledgersift.bars.cleaning import get_latest_revisions
from ledgersift.bars.valuation import convert_at_market_rate
from ledgersift.plans.inputs import (
    closes,
    load_complete_bars,
    load_timestamped_transactions,
)
from ledgersift.sources.tables import read_table

# The instrument whose price is used as the exchange rate for transaction amounts.
RATE_SYMBOL = "FX000000"


def moving_average(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each bar with the three-row moving average of its symbol's close prices."""
    return indicators.compute_moving_averages(
        read_table(spark, warehouse, "price_bars")
    )


def moving_average_preview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first 20 bars of each symbol with their moving average."""
    return indicators.preview_moving_averages(
        read_table(spark, warehouse, "price_bars")
    )


def preview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first 20 bars across all symbols, in time order, with their moving average."""
    symbol_previews_df = moving_average_preview(spark, warehouse).drop("row_no")
    return symbol_previews_df.orderBy(*indicators.FEED_ORDER).limit(
        indicators.PREVIEW_ROWS
    )


def exponential_moving_average(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each close price series with its exponential moving averages for spans of 3 and 48 bars."""
    return indicators.compute_emas(closes(spark, warehouse))


def moving_average_crossovers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the bars where the 3-row moving average crosses the 24-row moving average."""
    return indicators.detect_crossovers(closes(spark, warehouse))


def backtest_average_strategy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backtest the moving average strategy per instrument, comparing return and risk with buy-and-hold."""
    return backtest_crossovers(closes(spark, warehouse))


def rolling_band_breaks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return close prices more than three standard deviations from the mean of the previous 20."""
    return indicators.detect_band_breakouts(closes(spark, warehouse))


def detect_bar_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the bars with an anomalous price move, price range or volume."""
    return detect_anomalous_bars(
        get_latest_revisions(load_complete_bars(spark, warehouse))
    )


def resample_bars(spark: SparkSession, warehouse: str) -> DataFrame:
    """Resample bars into four-hour, daily and weekly candles."""
    return resampling.resample(
        get_latest_revisions(load_complete_bars(spark, warehouse))
    )


def fill_bar_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Gap-fill each series to regular 30-minute intervals and add a 90-minute moving average."""
    return resampling.fill_gaps(closes(spark, warehouse))


def amount_candles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate amounts into 30-minute candles per transaction type, with a moving average."""
    return resampling.build_transaction_candles(
        load_timestamped_transactions(spark, warehouse)
    )


def amounts_at_market_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Convert each timestamped transaction's amount at the market rate as of its timestamp."""
    amounts_df = load_timestamped_transactions(spark, warehouse).select(
        "row_id", "txn_time", "amount"
    )
    return convert_at_market_rate(
        amounts_df, read_table(spark, warehouse, "price_bars"), RATE_SYMBOL
    )
