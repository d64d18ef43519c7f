"""Parallelism for compute-heavy stages. Spark sizes partitions by bytes, not by compute cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASKS_PER_GROUP = 1_000
_SPLIT_BYTES = 128 * 1024 * 1024


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses input file sizes and ignores filters."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all shuffle partitions; the explicit count prevents AQE coalescing."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys)


def task_group() -> Column:
    """Return a key for merging sketches in two stages, so no single task receives them all."""
    return F.floor(F.spark_partition_id() / TASKS_PER_GROUP).alias("task_group")


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the input has too few files and bytes to use every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_size_bytes(rows) >= parallelism * _SPLIT_BYTES
        or len(rows.inputFiles()) >= parallelism
    ):
        return rows
    return rows.repartition(parallelism, key)
