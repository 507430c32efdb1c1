"""Collect input and shuffle record counts from Spark's in-memory status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Per-stage counts of input records (`read`) and shuffle write records (`shuffled`)."""

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect metrics for the stages that run within the block. The yielded object is populated on exit."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    first_stage_id = scala_context.dagScheduler().nextStageId()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, scala_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            metrics.read.append(stage.inputRecords())
            metrics.shuffled.append(stage.shuffleWriteRecords())
