"""Queries for each instrument's candlestick chart and its components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.bars import charts
from ledgersift.jobs.charting import build_anomaly_marks
from ledgersift.plans.inputs import load_complete_bars
from ledgersift.sources.tables import read_table


def candlestick_chart(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each complete bar's index, scaled prices and volume, direction, axis label and anomaly mark flag."""
    return charts.build_candles(
        load_complete_bars(spark, warehouse), _read_marks(spark, warehouse)
    ).drop("bar_time")


def overlay_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the highlight position, scaled height and caption for each anomaly mark that matches a bar."""
    return charts.build_highlights(
        load_complete_bars(spark, warehouse), _read_marks(spark, warehouse)
    )


def overlay_detected_bars(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build highlights from z-score anomalies instead of manual marks."""
    bars_df = load_complete_bars(spark, warehouse)
    return charts.build_highlights(bars_df, build_anomaly_marks(bars_df))


def chart_overview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Downsample each series to at most 46 candles so it fits on one chart."""
    return charts.downsample_bars(
        load_complete_bars(spark, warehouse), _read_marks(spark, warehouse)
    )


def bar_extent(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the price range and maximum volume that define each chart's axes."""
    return charts.compute_extents(load_complete_bars(spark, warehouse))


def price_levels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the six labelled grid lines for each chart."""
    return charts.compute_grid_levels(bar_extent(spark, warehouse))


def candle_shape(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each complete bar's direction, body and wick, in price units."""
    return charts.shapes(load_complete_bars(spark, warehouse))


def bar_index(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each complete bar's zero-based index on its chart."""
    return charts.with_bar_index(load_complete_bars(spark, warehouse)).select(
        "symbol", "bar_id", "bar_index"
    )


def every_nth_bar(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a time axis label for every fifth bar of each chart."""
    indexed_df = charts.with_bar_index(load_complete_bars(spark, warehouse))
    return indexed_df.select(
        "symbol", "bar_index", charts.axis_label().alias("label")
    ).where(F.isnotnull("label"))


def scale_prices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Scale each complete bar's OHLC prices to chart y-coordinates."""
    return _read_scaled_bars(spark, warehouse).select(
        "symbol", "bar_id", "open_y", "high_y", "low_y", "close_y"
    )


def scale_volume(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each complete bar's volume as a fraction of its chart's maximum volume."""
    return _read_scaled_bars(spark, warehouse).select(
        "symbol", "bar_id", "volume_share"
    )


def _read_marks(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "bar_marks")


def _read_scaled_bars(spark: SparkSession, warehouse: str) -> DataFrame:
    return charts.with_scaled_values(
        load_complete_bars(spark, warehouse), bar_extent(spark, warehouse)
    )
