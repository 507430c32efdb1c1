"""Simple and exponential moving averages over series of any length."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgersift.operators.cut_points import CHUNK_COL
from ledgersift.operators.series import Series

MOVING_AVERAGE_ROWS = 3


def with_moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int = MOVING_AVERAGE_ROWS,
    name: str = "moving_avg",
) -> DataFrame:
    """Add the mean of `value_col` over the current and `window_size - 1` preceding rows, ignoring nulls.

    The frame is row-based, so time gaps do not affect it, and it is shorter at the start of a series.
    """
    if window_size < 1:
        raise ValueError("A moving average covers at least one row.")
    series = Series.of(df, keys, order_by, lookback=window_size - 1)
    return series.with_columns(
        {name: F.avg(value_col).over(series.frame(1 - window_size))}
    ).to_frame()


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add an exponential moving average (EMA) of the non-null `value_col` for each name and span in `spans`.

    Each EMA is seeded with the first value of its series and uses alpha = 2 / (span + 1). The
    recurrence is linear, so the EMA at every chunk boundary can be derived from one summary per chunk.
    Chunks are then processed independently from those seeds, one Arrow batch at a time.
    """
    alphas = {name: 2 / (span + 1) for name, span in spans.items()}
    series = Series.of(df, keys, order_by)
    with_start_flags = series.with_columns(
        {"_starts_chunk": F.row_number().over(series.window) == 1}
    )
    seeded_df = series.carry(
        with_start_flags.rows, _emas_at_chunk_boundaries(series, value_col, alphas)
    )
    input_cols = df.columns

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_emas = dict.fromkeys(alphas, np.nan)
        for batch in filter(len, batches):
            is_chunk_start = batch["_starts_chunk"].to_numpy(zero_copy_only=False)
            values = batch[value_col].to_numpy()
            result = batch.select(input_cols)
            for name, alpha in alphas.items():
                # Seed a new chunk from its boundary EMA, and a batch that starts mid-chunk from the previous batch.
                seeds = np.where(
                    is_chunk_start, batch[name].to_numpy(zero_copy_only=False), np.nan
                )
                seeds[0] = seeds[0] if is_chunk_start[0] else last_emas[name]
                ewm_input = pd.Series(
                    np.where(
                        np.isnan(seeds), values, alpha * values + (1 - alpha) * seeds
                    )
                )
                emas = (
                    ewm_input.groupby(is_chunk_start.cumsum())
                    .ewm(alpha=alpha, adjust=False)
                    .mean()
                    .to_numpy()
                )
                last_emas[name] = emas[-1]
                result = result.append_column(name, pa.array(emas))
            yield result

    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in alphas)]
    )
    return seeded_df.sortWithinPartitions(*keys, CHUNK_COL, *order_by).mapInArrow(
        compute_emas, schema
    )


def _emas_at_chunk_boundaries(
    series: Series, value_col: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Return the EMAs just before each chunk's first row, or null for the first chunk of a series."""
    descending_window = Window.partitionBy(*series.keys, CHUNK_COL).orderBy(
        *map(F.desc, series.order)
    )
    with_age = series.with_columns({"_age": F.row_number().over(descending_window) - 1})
    chunk_summaries_df = with_age.summarize(
        *(
            F.struct(
                F.max_by(value_col, "_age").cast("double").alias("first"),
                F.sum(alpha * F.pow(1 - alpha, F.col("_age")) * F.col(value_col)).alias(
                    "added"
                ),
                F.pow(1 - alpha, F.count("*")).alias("kept"),
            ).alias(name)
            for name, alpha in alphas.items()
        )
    )

    def update_ema(ema: Column, chunk: Column) -> Column:
        return chunk["added"] + chunk["kept"] * F.coalesce(ema, chunk["first"])

    preceding_chunks = series.chunks.rowsBetween(Window.unboundedPreceding, -1)
    initial_ema = F.lit(None).cast("double")
    return chunk_summaries_df.withColumns(
        {
            name: F.aggregate(
                F.collect_list(name).over(preceding_chunks), initial_ema, update_ema
            )
            for name in alphas
        }
    )
