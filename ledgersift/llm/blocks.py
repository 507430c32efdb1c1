"""Applies vectorized functions to a DataFrame in Arrow blocks of bounded size.

Rows are never split, so a task's memory usage scales with the block size or its longest text.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    row_bytes: int = 64,
) -> DataFrame:
    """Apply `func` to blocks of `df`. It must return the columns of `schema`, in order.

    Each row counts towards `block_bytes` as `row_bytes` plus the byte length of its `text` column, if present.
    """
    to_batch = _make_batch_converter(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = np.full(len(batch), row_bytes)
            if "text" in batch.schema.names:
                row_sizes += pc.binary_length(batch["text"]).to_numpy()
            _, block_starts = np.unique(
                (np.cumsum(row_sizes) - row_sizes) // block_bytes, return_index=True
            )
            for start, end in pairwise([*block_starts, len(batch)]):
                yield to_batch(func(batch[start:end]))
        # Python workers are reused, so release Arrow's unused memory rather than holding it during later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group of `df`. The caller must bound the group size."""
    to_batch = _make_batch_converter(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_batch(func(group))]), schema
    )


def map_sorted_groups(
    df: DataFrame,
    key: str,
    sort_columns: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to blocks of complete groups, each sorted by `sort_columns`. The caller must bound the group size."""
    to_batch = _make_batch_converter(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            block = pa.concat_batches([*carryover, batch])
            last_group_start = pc.index(block[key], block[key][-1]).as_py()
            carryover = [block[last_group_start:]]
            if last_group_start:
                yield to_batch(func(block[:last_group_start]))
        yield from (to_batch(func(block)) for block in carryover)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_columns)
        .mapInArrow(process_partition, schema)
    )


def _make_batch_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _configure_worker_path(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return to_batch


def _configure_worker_path(spark: SparkSession) -> None:
    """Add the source checkout to the workers' PYTHONPATH. On a cluster, install the package or pass `--py-files`."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
