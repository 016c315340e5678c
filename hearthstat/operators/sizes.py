"""Estimates of table size and cluster parallelism that require no data scan."""

from pyspark.sql import DataFrame, SparkSession

TASKS_PER_CORE = 8
# Spark's file-based size estimate is only reliable through these plan nodes. It ignores data added by explode or Python.
_NON_EXPANDING_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Project",
    "Filter",
    "Aggregate",
    "Union",
    "RepartitionByExpression",
}


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, judging by the size of its files."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return _is_within_broadcast_threshold(plan, df.sparkSession) and _is_non_expanding(
        plan
    )


def has_unsafe_broadcast_estimate(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` even though it may be much larger than its source files."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return _is_within_broadcast_threshold(
        plan, df.sparkSession
    ) and not _is_non_expanding(plan)


def _is_within_broadcast_threshold(plan, spark: SparkSession) -> bool:
    return (
        int(plan.stats().sizeInBytes())
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def _is_non_expanding(plan) -> bool:
    children = plan.children()
    return plan.nodeName() in _NON_EXPANDING_NODES and all(
        _is_non_expanding(children.apply(i)) for i in range(children.size())
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops Spark from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_per_stage(spark: SparkSession) -> int:
    """Return the target task count per stage. A key is hot if it holds more than one task's share of the rows."""
    return max(
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism * TASKS_PER_CORE,
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate one task per core plus one per ``bytes_per_task`` of source files, capped at `tasks_per_stage`."""
    spark = df.sparkSession
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    return min(
        spark.sparkContext.defaultParallelism + input_bytes // bytes_per_task,
        tasks_per_stage(spark),
    )
