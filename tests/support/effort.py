"""Helpers for collecting Spark execution metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.results import get_initial_plan


@dataclass
class ExecutionMetrics:
    """Counts of rows read, shuffled and written, plus the physical plan of each write.

    `writer_memory` is the peak execution memory (sorts, aggregates, joins) of write tasks in bytes.
    """

    read: int = 0
    shuffled: int = 0
    written: int = 0
    writer_memory: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def effort(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the enclosed jobs. Counters are read from Spark's status store on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        metrics.plans.append(get_initial_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_plan)
        yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.read += stage.inputRecords()
            metrics.shuffled += stage.shuffleWriteRecords()
            metrics.written += stage.outputRecords()
            metrics.writer_memory += (
                stage.peakExecutionMemory() if stage.outputRecords() else 0
            )
