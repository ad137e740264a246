"""Helpers for measuring Spark input and shuffle volume from completed stage metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total input row count across its stages."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total shuffle rows written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total shuffle bytes written by its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    action()
    # Spark quickly evicts skipped stages from the status store, so ignore missing stage IDs.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    stage_ids = filter(get_stage_info, range(start_stage_id + 1, run_marker_stage()))
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
