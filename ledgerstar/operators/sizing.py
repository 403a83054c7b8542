"""Estimate task counts so that per-task memory stays bounded as the input grows.

Spark sizes tasks by compressed bytes, but a hash table or a sort needs many times as much memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ADVISED_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate ratio of in-memory size to Parquet size.
EXPANSION = 8
# Below this input size, scheduling overhead outweighs the cost of running a task.
MIN_BYTES_PER_TASK = 1 << 19
MAX_TASKS = 32_768


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the tasks needed to fit each input partition in memory and use the available cores."""
    spark = df.sparkSession
    size_bytes = stored_bytes(df)
    if size_bytes is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_by_bytes = math.ceil(size_bytes * EXPANSION / advised_bytes(spark))
    tasks_by_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    return min(max(tasks_by_bytes, tasks_by_cores, 2), MAX_TASKS)


def stored_bytes(df: DataFrame) -> int | None:
    """Return the size of the tables that ``df`` scans, or None if unknown. Runs no Spark job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return (
        size_bytes if size_bytes < df.sparkSession._jconf.defaultSizeInBytes() else None
    )


def advised_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get(ADVISED_SIZE_SETTING)
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
