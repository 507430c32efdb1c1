"""Exports tab-separated bar files to CSV with the moving average of the close price."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import SYMBOL_KEY
from ledgersift.bars.indicators import PREVIEW_ROWS
from ledgersift.functions.parsing import BAR_TIME_FORMAT
from ledgersift.operators.smoothing import MOVING_AVERAGE_ROWS, with_moving_average
from ledgersift.sources.bar_files import conform_to_bar_schema, read_inferred
from ledgersift.sources.csv_export import export_csv, read_export
from ledgersift.sources.folders import list_names
from ledgersift.sources.tables import BAR_FIELDS
from ledgersift.workspace import materialize

# Break timestamp ties on the value columns, so the result is independent of line and file order.
BAR_ORDER = (
    "bar_time",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "volume",
)


def export_moving_average(
    spark: SparkSession,
    source: str,
    target: str,
    window_size: int = MOVING_AVERAGE_ROWS,
    time_format: str = BAR_TIME_FORMAT,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Write the bars at `source` and their `moving_avg` to `target`, overwriting any previous export.

    All files for a symbol form one series. The symbol column is omitted if the source has no symbol folders.
    Prints a preview and returns the export read back from `target`. If the source has no bar files,
    raises FileNotFoundError rather than overwriting an existing export.
    """
    load_result = read_inferred(spark, source, time_format)
    if not load_result.files and list_names(spark, target):
        raise FileNotFoundError(
            f"There are no bar files in {source}, so {target} was left as it is."
        )
    if load_result.undated_lines:
        print(
            f"Bars without a {time_format} time, which sort first: {load_result.undated_lines}",
            file=sys.stderr,
        )
    bars = materialize(conform_to_bar_schema(load_result.lines, time_format))

    # `line_id` breaks ties between exact duplicates, so that even a long run of them can be split.
    sort_columns = [*BAR_ORDER, "line_id"]
    output_columns = [
        *(SYMBOL_KEY if load_result.has_symbols or not load_result.files else ()),
        *BAR_FIELDS,
        "moving_avg",
    ]
    result_df = with_moving_average(
        bars, SYMBOL_KEY, sort_columns, "close_price", window_size
    ).select(*output_columns)
    export_csv(result_df, target)
    if preview_rows:
        # The window frame only looks backward, so the preview can be computed from the first rows alone.
        window = (
            Window.partitionBy(*SYMBOL_KEY)
            .orderBy(*sort_columns)
            .rowsBetween(1 - window_size, 0)
        )
        preview_df = bars.orderBy(*SYMBOL_KEY, *sort_columns).limit(preview_rows)
        preview_df.withColumn("moving_avg", F.avg("close_price").over(window)).select(
            *output_columns
        ).show(preview_rows)
    return read_export(spark, target, result_df.schema, multi_line=False)
