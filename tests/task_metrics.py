"""Collect Spark task metrics for jobs run inside a ``with`` block."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with byte totals when the block exits.

    The keys are ``shuffled`` (shuffle write), ``written`` (output) and ``buffered`` (peak
    execution memory used for sorting or aggregation).
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    # Skipped stages run no tasks and are evicted from the status store first in long sessions.
    for stage_id in [
        info.stageId for info in stages if info and info.numCompletedTasks
    ]:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        totals["shuffled"] += stage.shuffleWriteBytes()
        totals["written"] += stage.outputBytes()
        totals["buffered"] += stage.peakExecutionMemory()
