"""Scratch directories on shared storage, so intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources.folders import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for transaction-level tables. IDs and running totals are delta-encoded.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory under the checkpoint root.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    scratch_dir = (
        f"{get_checkpoint_root(spark)}/ledgersift-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = resolve(spark, scratch_dir)
    file_system.mkdirs(path)
    if scope := _scope.get(None):
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in a long-running job."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, enables downstream column pruning, and gives the optimizer an actual
    size for choosing between a broadcast and a shuffle. If `compact` is set, write with `COMPACT_PARQUET`.
    """
    return _write_scratch_table(
        df, create_scratch_folder(df.sparkSession, "table"), compact
    )


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Like `materialize(build_df())`, but delete the intermediate scratch directories that `build_df` creates."""
    scratch_dir = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _write_scratch_table(build_df(), scratch_dir)


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by `materialize`, ignoring other DataFrames. Call only once nothing reads them."""
    for df in dfs:
        if scratch_dir := _table_folders.pop(df, None):
            file_system, path = resolve(df.sparkSession, scratch_dir)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def _write_scratch_table(
    df: DataFrame, scratch_dir: str, compact: bool = False
) -> DataFrame:
    spark = df.sparkSession
    with ExitStack() as stack:
        # Shuffle files are not needed once the table is written, so let Spark delete them immediately.
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.set, SHUFFLE_CLEANUP_SETTING, "false")
        df.write.options(**(COMPACT_PARQUET if compact else {})).mode("append").parquet(
            scratch_dir
        )
    materialized_df = spark.read.schema(df.schema).parquet(scratch_dir)
    _table_folders[materialized_df] = scratch_dir
    return materialized_df
