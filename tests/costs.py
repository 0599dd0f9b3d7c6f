"""Helpers for measuring job cost from the Spark session's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_stage_metrics(spark: SparkSession, group_id: str) -> list:
    """Return the metrics for each stage in a job group. For a streaming query, the group ID is its run ID."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may be evicted from the status store immediately.
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    group_id, stages = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield stages
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages += get_stage_metrics(spark, group_id)


def shuffled_rows(stages: list) -> int:
    """Return the total number of shuffle records written by the stages."""
    return sum(stage.shuffleWriteRecords() for stage in stages)


def shuffled_bytes(stages: list) -> int:
    """Return the total compressed shuffle bytes written by the stages."""
    return sum(stage.shuffleWriteBytes() for stage in stages)
