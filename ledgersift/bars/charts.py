"""Build candlestick chart data, one chart per symbol. All functions take complete bars.

Y coordinates are normalized to the chart's price range and follow screen convention: 0 is the highest
price and 1 the lowest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import SYMBOL_KEY, filter_complete_bars
from ledgersift.bars.resampling import ohlcv_aggregates
from ledgersift.functions.clock import format_iso_minute, int_divide
from ledgersift.operators.joins import join_groups, with_partition_id
from ledgersift.operators.series import Series
from ledgersift.operators.versions import earliest_per_key
from ledgersift.sources.tables import BAR_FIELDS, PRICE_FIELDS

# Default chart layout: a time label on every fifth bar, five grid intervals and at most 46 candles.
LABEL_STRIDE = 5
GRID_STEPS = 5
MAX_CANDLES = 46

_BAR_MATCH_COLUMNS = ["symbol", *BAR_FIELDS]


@dataclass(frozen=True)
class Chart:
    """Data for rendering a chart: `candles`, price grid `levels` and `highlights` for marked bars."""

    candles: DataFrame
    levels: DataFrame
    highlights: DataFrame


def build_chart(bars: DataFrame, marks: DataFrame) -> Chart:
    """Build a chart from each symbol's complete bars in feed order, including any matching `marks`.

    `bar_id` must be unique within a symbol.
    """
    complete_bars = filter_complete_bars(bars)
    return Chart(
        build_candles(complete_bars, marks),
        compute_grid_levels(compute_extents(complete_bars)),
        build_highlights(complete_bars, marks),
    )


def build_candles(bars: DataFrame, marks: DataFrame) -> DataFrame:
    """Return each bar's index, scaled prices and volume, direction, axis label and `marked` flag."""
    joined = _with_chart_coordinates(bars).join(
        count_marks_per_bar(bars, marks), ["symbol", "bar_id"], "left"
    )
    return joined.select(
        "symbol",
        "bar_index",
        "bar_id",
        "bar_time",
        "open_y",
        "high_y",
        "low_y",
        "close_y",
        "volume_share",
        direction().alias("direction"),
        axis_label().alias("axis_label"),
        F.col("marks").isNotNull().alias("marked"),
    )


def build_highlights(bars: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the position, scaled height and caption of each mark that matches a bar."""
    coordinates = _match_marks_to_bars(
        _with_chart_coordinates(bars), marks, "bar_index", "high_y", "span_y"
    )
    matched = join_groups(
        with_partition_id(_flatten_marks(marks)),
        coordinates,
        _BAR_MATCH_COLUMNS,
        "marks",
        where=F.col("marks").isNotNull(),
    )
    return matched.select(
        "symbol", "bar_index", "bar_id", "high_y", "span_y", "caption"
    )


def compute_extents(bars: DataFrame) -> DataFrame:
    """Compute the bar count, price range and maximum volume per symbol."""
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.min(_min_bar_price()).alias("min_price"),
        F.max(_max_bar_price()).alias("max_price"),
        F.max("volume").alias("max_volume"),
    )


def compute_grid_levels(extents: DataFrame, steps: int = GRID_STEPS) -> DataFrame:
    """Generate evenly spaced descending prices for each `compute_extents` row, labelled to three decimals."""
    max_price = F.col("max_price")
    min_price = F.col("min_price")
    levels = extents.withColumn(
        "level_no", F.explode(F.sequence(F.lit(0), F.lit(steps)))
    )
    price_levels = levels.select(
        "symbol",
        "level_no",
        (max_price - F.col("level_no") * (max_price - min_price) / steps).alias(
            "price"
        ),
    )
    # Round first so that tiny negative values are not formatted as -0.000.
    return price_levels.withColumn(
        "label", F.format_string("%.3f", F.round("price", 3))
    )


def with_bar_index(bars: DataFrame) -> DataFrame:
    """Add each bar's zero-based index within its symbol's feed."""
    return Series.of(bars, SYMBOL_KEY, ["bar_id"]).with_position("bar_index").to_frame()


def with_scaled_values(bars: DataFrame, extents: DataFrame) -> DataFrame:
    """Add each price's y coordinate, the high-to-low `span_y` and `volume_share`, using `compute_extents` output."""
    scaled_cols = _scaled_columns()
    return (
        join_groups(bars, extents, SYMBOL_KEY, "bars")
        .withColumns(scaled_cols)
        .select(*bars.columns, *scaled_cols)
    )


def direction() -> Column:
    """Return `up` if a candle closes above its open, otherwise `down`."""
    return F.when(F.col("close_price") > F.col("open_price"), "up").otherwise("down")


def axis_label(stride: int = LABEL_STRIDE) -> Column:
    """Format the bar time to the minute if `bar_index` is a multiple of `stride`; otherwise return null."""
    return F.when(
        F.col("bar_index") % stride == 0, format_iso_minute(F.col("bar_time"))
    )


def shapes(bars: DataFrame) -> DataFrame:
    """Return each bar's candle geometry in price units. `wick_span` is negative if high and low are swapped."""
    return bars.select(
        "bar_id",
        "symbol",
        "bar_time",
        direction().alias("direction"),
        F.least("open_price", "close_price").alias("body_low"),
        F.greatest("open_price", "close_price").alias("body_high"),
        (F.col("high_price") - F.col("low_price")).alias("wick_span"),
    )


def count_marks_per_bar(bars: DataFrame, marks: DataFrame) -> DataFrame:
    """Count `marks` per symbol and `bar_id`. A mark matches the first bar with the same symbol, time and OHLCV."""
    return _match_marks_to_bars(bars, marks).select("symbol", "bar_id", "marks")


def downsample_bars(
    bars: DataFrame, marks: DataFrame, candles: int = MAX_CANDLES
) -> DataFrame:
    """Downsample each series in time order to at most `candles` candles, preserving extremes and mark counts."""
    indexed = (
        Series.of(bars, SYMBOL_KEY, ["bar_time", "bar_id"])
        .with_position("position", "length")
        .to_frame()
    )
    length = F.col("length")
    candle_no = int_divide(
        F.col("position") * F.least(length, F.lit(candles)), length
    ).cast("int")
    return (
        indexed.join(count_marks_per_bar(bars, marks), ["symbol", "bar_id"], "left")
        .groupBy("symbol", candle_no.alias("candle_no"))
        .agg(
            F.min("bar_time").alias("started_at"),
            *ohlcv_aggregates("position"),
            F.count("*").alias("bars"),
            F.coalesce(F.sum("marks"), F.lit(0)).alias("marks"),
        )
    )


def _with_chart_coordinates(bars: DataFrame) -> DataFrame:
    """Add each bar's index and scaled values. The same shuffle computes both the index and the axis extents."""
    max_exprs = {
        "max_price": _max_bar_price(),
        "negated_min_price": -_min_bar_price(),
        "max_volume": F.col("volume"),
    }
    series = Series.of(bars, SYMBOL_KEY, ["bar_id"]).with_position(
        "bar_index", largest=max_exprs
    )
    return (
        series.to_frame()
        .withColumn("min_price", -F.col("negated_min_price"))
        .withColumns(_scaled_columns())
    )


def _match_marks_to_bars(
    bars: DataFrame, marks: DataFrame, *extra_cols: str
) -> DataFrame:
    """For each matched join key, return the mark count and the first bar's `bar_id` and `extra_cols`.

    Marks are pre-aggregated so that duplicates cause no join fan-out, and only matching bars are aggregated.
    Grouping by a struct instead of the join keys lets Spark split partitions skewed by duplicate bars.
    """
    counts = (
        _flatten_marks(marks)
        .groupBy(*_BAR_MATCH_COLUMNS)
        .agg(F.count("*").alias("marks"))
    )
    matches = bars.join(counts, _BAR_MATCH_COLUMNS).select(
        F.struct(*_BAR_MATCH_COLUMNS).alias("bar"), "marks", "bar_id", *extra_cols
    )
    return earliest_per_key(matches, ["bar"], ["bar_id"]).select(
        "bar.*", "marks", "bar_id", *extra_cols
    )


def _max_bar_price() -> Column:
    return F.greatest("high_price", "open_price", "close_price")


def _min_bar_price() -> Column:
    return F.least("low_price", "open_price", "close_price")


def _scaled_columns() -> dict[str, Column]:
    max_price = F.col("max_price")
    price_range = F.col("max_price") - F.col("min_price")
    scaled_cols = {
        name.replace("_price", "_y"): _safe_divide(max_price - F.col(name), price_range)
        for name in PRICE_FIELDS
    }
    scaled_cols["span_y"] = _safe_divide(
        F.col("high_price") - F.col("low_price"), price_range
    )
    scaled_cols["volume_share"] = _safe_divide(F.col("volume"), F.col("max_volume"))
    return scaled_cols


def _flatten_marks(marks: DataFrame) -> DataFrame:
    """Flatten each mark's `bar` struct, add a caption, and drop marks that cannot match a complete bar."""
    flattened = marks.select(
        "symbol", "bar.*", F.concat_ws(",", "anomaly_types").alias("caption")
    )
    return filter_complete_bars(flattened).where(F.col("symbol").isNotNull())


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
