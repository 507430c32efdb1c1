"""Builds candlestick chart data from tab-separated bar files, with anomalies highlighted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.bars.anomalies import detect_anomalous_bars
from ledgersift.bars.charts import Chart, build_chart
from ledgersift.bars.cleaning import SYMBOL_KEY, get_latest_revisions
from ledgersift.functions.parsing import BAR_TIME_FORMAT, parse_bar_time
from ledgersift.jobs.errors import reporting_errors
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.series import Series
from ledgersift.sources.bar_files import LINE_ORDER, read_typed
from ledgersift.workspace import materialize, release

CHART_ERROR_PREFIX = "Error: "


def chart_bar_files(
    spark: SparkSession, source: str, target: str, time_format: str = BAR_TIME_FORMAT
) -> Chart:
    """Chart each instrument's complete bars in file and line order, and write the result under `target`.

    A candle has a `caption` if the z-score rule flags its bar. Returns the chart read back from `target`.
    Errors reading the input are reported to stderr and re-raised.
    """
    with reporting_errors(CHART_ERROR_PREFIX):
        bars = _assign_bar_ids(read_typed(spark, source).bars, time_format)
    chart = build_chart(bars, build_anomaly_marks(bars))
    highlights = materialize(chart.highlights)
    candles = chart.candles.join(
        highlights.select("symbol", "bar_id", "caption"), ["symbol", "bar_id"], "left"
    )
    return write_chart(Chart(candles, chart.levels, highlights), target)


def build_anomaly_marks(bars: DataFrame) -> DataFrame:
    """Return materialized chart marks for complete bars whose latest revision is flagged by the z-score rule."""
    return materialize(
        detect_anomalous_bars(get_latest_revisions(bars)).withColumnRenamed(
            "data", "bar"
        )
    )


def write_chart(chart: Chart, folder: str) -> Chart:
    """Write the chart's three tables to new Parquet folders under `folder`, and return them read back."""
    saved_tables = {}
    for name, df in vars(chart).items():
        df.write.parquet(f"{folder}/{name}")
        saved_tables[name] = df.sparkSession.read.schema(df.schema).parquet(
            f"{folder}/{name}"
        )
    return Chart(**saved_tables)


def _assign_bar_ids(lines: DataFrame, time_format: str) -> DataFrame:
    """Drop lines without a valid timestamp and assign a sequential `bar_id` within each symbol."""
    parsed_df = with_columns_no_pushdown(
        lines, {"bar_time": parse_bar_time(F.col("bar_time"), time_format)}
    )
    parsed_df = materialize(parsed_df.where(F.isnotnull("bar_time")))
    bars = materialize(
        Series.of(parsed_df, SYMBOL_KEY, LINE_ORDER)
        .with_position("bar_id")
        .to_frame()
        .drop(*LINE_ORDER)
    )
    release(parsed_df)
    return bars
