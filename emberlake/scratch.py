"""Scratch tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss, and gives the optimizer
accurate size statistics. Lazily evaluated results may still read these tables, so they are deleted
only when a :func:`working_tables` block exits. Tables created outside such a block remain under
``emberlake-<application id>``.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from emberlake.sources.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="emberlake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_folder().name


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Scope scratch tables to a new directory that is deleted when the block exits.

    DataFrames defined inside the block must be written or collected before it exits.
    """
    with Folder(spark, shared_folder(spark)).temporary("emberlake") as scratch_dir:
        token = _scoped_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    parent_dir = (
        _scoped_scratch_folder.get() or f"{shared_folder(spark)}/emberlake-{app_id}"
    )
    return f"{parent_dir}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, max_file_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch table, at most ``max_file_rows`` per file, and read it back."""
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    writer = (
        df.write.option("maxRecordsPerFile", max_file_rows)
        if max_file_rows
        else df.write
    )
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
