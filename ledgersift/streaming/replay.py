"""Replays historical data through incremental jobs in arrival order, for backtesting or backfilling."""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.sources.line_archive import restore_files
from ledgersift.sources.transaction_files import stream_files
from ledgersift.streaming.job import StreamJob
from ledgersift.workspace import COMPACT_PARQUET, create_scratch_folder

NUM_REPLAY_BATCHES = 3

_MIN_FILE_SIZE = 30_000


def compute_batch_boundaries(
    history: DataFrame, order_by: Column | str, waves: int = NUM_REPLAY_BATCHES
) -> list[Any]:
    """Return the inclusive upper bounds of up to `waves` equal-width ranges of the date or integer column `order_by`."""
    min_value, max_value = history.agg(F.min(order_by), F.max(order_by)).first()
    return (
        []
        if min_value is None
        else sorted(
            {
                min_value + (max_value - min_value) * i // waves
                for i in range(1, waves + 1)
            }
        )
    )


def split_into_batches(
    history: DataFrame, order_by: Column | str, waves: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `history` into consecutive ranges of `order_by`, which must be non-null."""
    upper_bounds = compute_batch_boundaries(history, order_by, waves)
    remaining_df = history
    batches = []
    order_col = F.col(order_by) if isinstance(order_by, str) else order_by
    for upper_bound in upper_bounds:
        batches.append(remaining_df.where(order_col <= upper_bound))
        remaining_df = history.where(order_col > upper_bound)
    return batches


def replay_table(
    job: StreamJob,
    history: DataFrame,
    order_by: Column | str,
    waves: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Stream a table through `job` and return the job's result.

    The job is stopped while each batch is staged, then restarted to read those files as one micro-batch.
    """
    stream, staged_batches = create_staged_stream(history, order_by, waves)
    for _ in staged_batches:
        job.catch_up(stream)
    return job.result()


def create_staged_stream(
    history: DataFrame, order_by: Column | str, waves: int = NUM_REPLAY_BATCHES
) -> tuple[DataFrame, Iterator[int]]:
    """Return an initially empty file stream and an iterator that stages one batch of `history` for it per step."""
    spark = history.sparkSession
    staging_dir = create_scratch_folder(spark, "inbox")
    # A batch may come from only a few input splits, so aim for one file per core to maintain parallelism.
    rows_per_file = max(
        _MIN_FILE_SIZE,
        history.count() // (waves * spark.sparkContext.defaultParallelism),
    )

    def stage_batches() -> Iterator[int]:
        for batch_index, batch_df in enumerate(
            split_into_batches(history, order_by, waves)
        ):
            batch_df.write.options(
                maxRecordsPerFile=rows_per_file, **COMPACT_PARQUET
            ).parquet(f"{staging_dir}/wave-{batch_index}")
            yield batch_index

    return (
        spark.readStream.schema(history.schema)
        .option("recursiveFileLookup", True)
        .parquet(staging_dir),
        stage_batches(),
    )


def replay_transaction_files(
    job: StreamJob, lines: DataFrame, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay archived CSV lines through `job` as whole files and return the job's result. See `replay_table`."""
    staging_dir = create_scratch_folder(lines.sparkSession, "inbox")
    stream = stream_files(lines.sparkSession, staging_dir)
    for batch_index, batch_df in enumerate(split_into_batches(lines, "file_id", waves)):
        restore_files(batch_df, f"{staging_dir}/wave-{batch_index}")
        job.catch_up(stream)
    return job.result()
