"""Collect Spark input and shuffle metrics, which unlike execution time are deterministic across runs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Total input rows and shuffle write bytes across a set of Spark jobs."""

    rows_read: int = 0
    bytes_shuffled: int = 0


@contextmanager
def work_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run in a ``with`` block. The metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: long-running sessions evict skipped stages from the status store first.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.bytes_shuffled += stage.shuffleWriteBytes()
