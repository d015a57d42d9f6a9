"""Size limits that control broadcasting and partitioning.

Both are Spark settings, so they can be tuned to executor memory. They affect only the execution
plan, never the rows a job returns.
"""

from math import ceil

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.factorloom.broadcastBytes"
TASK_ROWS = "spark.factorloom.taskRows"

_DEFAULTS = {BROADCAST_BYTES: 128 * 1024 * 1024, TASK_ROWS: 5_000_000}
_ROW_OVERHEAD_BYTES = 48
_MIN_TASK_VALUES = 10_000


def _get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def max_broadcast_rows(spark: SparkSession, width: int) -> int:
    """Return the maximum number of rows of ``width`` eight-byte values that can be broadcast."""
    return _get_setting(spark, BROADCAST_BYTES) // (_ROW_OVERHEAD_BYTES + 8 * width)


def fits_broadcast(spark: SparkSession, rows: int, width: int) -> bool:
    """Return whether the row count is within :func:`max_broadcast_rows`."""
    return rows <= max_broadcast_rows(spark, width)


def task_rows(spark: SparkSession, row_weight: int = 1) -> int:
    """Return a task's in-memory row limit, where each row is the size of ``row_weight`` ratings."""
    return max(1, _get_setting(spark, TASK_ROWS) // row_weight)


def task_count(spark: SparkSession, rows: int, row_weight: int = 1) -> int:
    """Return a task count that respects :func:`task_rows` and uses idle cores given enough data."""
    tasks_for_memory = ceil(rows / task_rows(spark, row_weight))
    max_useful_tasks = ceil(rows * row_weight / _MIN_TASK_VALUES)
    return max(
        1,
        tasks_for_memory,
        min(max_useful_tasks, spark.sparkContext.defaultParallelism),
    )
