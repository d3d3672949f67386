"""Count the rows read, shuffled and written by Spark jobs within a ``with`` block."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read``, ``shuffled`` and ``written``, populated on exit."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long-running session, Spark evicts skipped stages immediately; they processed no rows.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        counts["read"] += stage.inputRecords()
        counts["shuffled"] += stage.shuffleWriteRecords()
        counts["written"] += stage.outputRecords()
