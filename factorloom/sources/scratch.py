"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage in a way that survives executor loss, and gives
downstream steps an exact row count for planning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import wraps
from inspect import signature
from typing import Any, ParamSpec
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from factorloom.errors import InvalidSetting
from factorloom.sources.files import ScratchFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "factorloom.scratchScope"

Arguments = ParamSpec("Arguments")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise InvalidSetting(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="factorloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory to use as a default output location."""
    return f"{get_shared_root(spark)}/factorloom/{prefix}-{uuid4().hex}"


def _new_scratch_path(spark: SparkSession) -> str:
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return f"{scope}/{uuid4().hex}" if scope else new_output_path(spark, "scratch")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Delete the tables materialized inside the block when it exits.

    Tables read by any DataFrame appended to the yielded list are retained. Outside a scope, tables
    remain until the application exits, so they would accumulate in a long-running service.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = ScratchFolder(spark, _new_scratch_path(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, str(folder))
    results: list[DataFrame] = []
    try:
        yield results
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        paths = (path for result in results for path in result.inputFiles())
        folder.remove(sparing={name for path in paths for name in path.split("/")})


def tidy(function: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a function to delete its intermediate tables, except those that its result reads.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        first_arg = signature(function).bind(*args, **kwargs).args[0]
        spark = (
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        )
        with scratch_scope(spark) as results:
            results.append(function(*args, **kwargs))
        return results[0]

    return wrapper


@dataclass(frozen=True)
class WriteResult:
    """A table on disk, its exact row count, and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True, kw_only=True)
class MaterializedTable(WriteResult):
    """An intermediate table stored in a scratch directory."""

    folder: ScratchFolder

    def release(self) -> None:
        """Delete the table early. Call only when nothing will read it again."""
        self.folder.remove()


def write_with_metrics(
    frame: DataFrame,
    path: str,
    metrics: dict[str, Column],
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: Column | None = None,
) -> WriteResult:
    """Write a new table, counting its rows and computing ``metrics`` in the same pass.

    Each value of ``partition_by`` is written to its own partition directory, ``slice=<value>``.
    """
    options = options or {}
    observation = Observation()
    metric_cols = [column.alias(name) for name, column in metrics.items()]
    df, slice_col = frame, None
    if partition_by is not None:
        df = frame.withColumn("slice", partition_by).hint("rebalance", "slice")
        slice_col = "slice"
    observed = df.observe(observation, expr("count(*) AS _rows"), *metric_cols)
    observed.write.options(**options).save(path, file_format, partitionBy=slice_col)
    stats = dict(observation.get)
    reader = frame.sparkSession.read.options(**options, recursiveFileLookup=True)
    return WriteResult(
        reader.load(path, file_format, frame.schema), stats.pop("_rows"), stats
    )


def materialize(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write a DataFrame to a scratch directory and read it back, so it is computed only once."""
    spark = frame.sparkSession
    folder = ScratchFolder(spark, _new_scratch_path(spark))
    result = write_with_metrics(frame, f"{folder}/rows", metrics)
    return MaterializedTable(result.frame, result.rows, result.metrics, folder=folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block, without truncating its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
