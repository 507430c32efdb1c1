"""Base class for streaming jobs, providing a checkpoint, a store and exactly-once micro-batch commits."""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.sources.store import Batch, Store, Table


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder, from which a new instance can resume.

    After a failure, Spark retries the unfinished micro-batch with the same batch ID. The store applies
    each batch ID only once, so no row is lost or double-counted.
    """

    output: ClassVar[Table]
    output_mode: ClassVar[str] = "append"
    # Jobs that read each micro-batch only once and keep no state in Spark can disable caching.
    caches_batch: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = Store(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one prepared micro-batch and write the results through `batch`."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the configured stream writer, ready for a trigger and `start()`."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_progress")
            .foreachBatch(self._commit)
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.writer(stream).trigger(availableNow=True).start().awaitTermination()

    def result(self) -> DataFrame:
        """Return the `output` table as of the last committed micro-batch."""
        return self.store.read(self.output)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            if self.caches_batch:
                stack.callback(batch_df.persist().unpersist)
                # A full scan gives downstream steps accurate size statistics and lets stateful operators
                # commit their state, even for a batch that the store has already applied.
                batch_df.count()
            self.store.apply(str(batch_id), lambda batch: self.process(batch_df, batch))
