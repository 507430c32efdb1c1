"""Computes chunk boundaries for long series and assigns rows to chunks.

The number of boundaries scales with the session's shuffle partition count, not the data size, so they
stay small enough to embed in the query plan as literals. A row's chunk then depends only on its own
values, so the assignment is deterministic across task retries. Boundaries come from a sample, which
affects how the work is partitioned but not the result.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgersift.session import get_shuffle_partitions

CHUNK_COL = "_chunk"
IS_OWNED_COL = "_own"

_SERIES_COL = "_series"

_MIN_CHUNKS = 128
_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 32
_MIN_DOWNSAMPLE_FACTOR = 16
# On average a chunk is at least this many times the size of its overlap with the previous chunk.
_CHUNK_TO_OVERLAP_RATIO = 8

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_chunks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], lookback: int
) -> DataFrame:
    """Add `CHUNK_COL`, which increases along a series and is null if the series is too short to split.

    At least `lookback` rows before each split point are copied into the next chunk with `IS_OWNED_COL` false.
    """
    # xxhash64 skips nulls, so hash each key's null flag as well.
    keyed_df = df.withColumn(
        _SERIES_COL, F.xxhash64(F.lit(0), *keys, *map(F.isnull, keys))
    )
    indexed_df = _with_boundary_index(
        keyed_df, order_cols, _compute_boundaries(keyed_df, order_cols, lookback)
    )
    # Boundaries come in pairs: the start of a chunk's overlap, then the start of the rows it owns.
    chunk_id = F.shiftright("_passed", 1)
    is_overlap = F.col("_passed") % 2 == 1
    chunked_df = indexed_df.withColumn(
        CHUNK_COL,
        F.explode(
            F.when(is_overlap, F.array(chunk_id, chunk_id + 1)).otherwise(
                F.array(chunk_id)
            )
        ),
    )
    return chunked_df.select(
        *df.columns,
        CHUNK_COL,
        F.col(CHUNK_COL).eqNullSafe(chunk_id).alias(IS_OWNED_COL),
    )


def _sample(
    keyed_df: DataFrame, order_cols: Sequence[str], size: int, thinning: int
) -> DataFrame:
    """Sample up to `size` distinct rows uniformly in one pass, keeping the minimum hash in each of `size` buckets.

    A prefilter keeps one row in `thinning`. It reads a single column, so it usually runs at the scan.
    """
    candidates_df = keyed_df.where(
        F.pmod(F.xxhash64(order_cols[-1]), F.lit(thinning)) == 0
    )
    hashed_df = candidates_df.withColumn("_draw", F.xxhash64(_SERIES_COL, *order_cols))
    sample_df = hashed_df.groupBy(F.pmod("_draw", F.lit(size))).agg(
        *(F.min_by(name, "_draw").alias(name) for name in (_SERIES_COL, *order_cols))
    )
    return sample_df.select(
        _SERIES_COL, F.struct(_SERIES_COL, *order_cols).alias("point")
    )


def _compute_boundaries(
    keyed_df: DataFrame, order_cols: Sequence[str], lookback: int
) -> list[str]:
    """Return sorted JSON boundaries, two per split: the point `lookback` samples earlier, and the split point.

    Every sampled point is a real row, so at least `lookback` rows lie between the two.
    """
    num_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    stride = max(_SAMPLES_PER_CHUNK, _CHUNK_TO_OVERLAP_RATIO * lookback)
    num_chunks = max(_MIN_CHUNKS, _CHUNKS_PER_TASK * num_partitions)
    # More shuffle partitions imply more data, so a smaller fraction is enough to fill the sample.
    sample_df = _sample(
        keyed_df,
        order_cols,
        size=num_chunks * stride,
        thinning=max(_MIN_DOWNSAMPLE_FACTOR, num_partitions // _MIN_DOWNSAMPLE_FACTOR),
    )

    series_window = Window.partitionBy(_SERIES_COL).orderBy("point")
    splits_df = sample_df.select(
        F.row_number().over(series_window).alias("rank"),
        F.array(F.lag("point", lookback).over(series_window), "point").alias("marks"),
    ).where(F.col("rank") % stride == 0)
    sorted_boundaries = F.sort_array(F.flatten(F.collect_list("marks")))
    return splits_df.agg(
        F.transform(
            sorted_boundaries,
            lambda boundary: F.to_json(boundary, _JSON_TIMESTAMP_OPTIONS),
        )
    ).first()[0]


def _with_boundary_index(
    keyed_df: DataFrame, order_cols: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Add `_passed`, the number of boundaries at or before the row, or null if its series is not split.

    This is a binary search, unrolled for code generation: each step checks one level of the search tree.
    """
    if not boundaries:
        return keyed_df.withColumn("_passed", F.lit(None).cast("int"))
    split_series_ids = sorted(
        {json.loads(boundary)[_SERIES_COL] for boundary in boundaries}
    )
    is_split = F.expr(
        f"{_SERIES_COL} IN ({', '.join(f'{series_id}L' for series_id in split_series_ids)})"
    )
    level_type = ArrayType(
        keyed_df.select(_SERIES_COL, *order_cols).schema.toNullable()
    )
    point = F.struct(_SERIES_COL, *order_cols).cast(level_type.elementType)
    df = keyed_df.withColumns(
        {"_point": F.when(is_split, point), "_passed": F.when(is_split, 0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 1 << bit
        level = F.from_json(
            F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"),
            level_type,
            _JSON_TIMESTAMP_OPTIONS,
        )
        goes_right = F.when(F.get(level, "_passed") <= F.col("_point"), 1).otherwise(0)
        df = df.withColumn("_passed", 2 * F.col("_passed") + goes_right)
    return df
