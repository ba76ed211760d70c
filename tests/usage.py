"""Measure the resource usage of Spark jobs using stage metrics from the status store."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return its per-stage metrics, such as `shuffleWriteRecords()` and `resultSize()`."""
    jvm_context = spark.sparkContext._jsc.sc()
    start_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    end_stage_id = jvm_context.dagScheduler().nextStageId()
    jvm_context.listenerBus().waitUntilEmpty()
    # Skipped stages are evicted from the status store in long-running sessions.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id, end_stage_id),
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
