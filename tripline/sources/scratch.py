"""Materialize intermediate results on shared storage so they survive executor loss.

All data is written under `spark.checkpoint.dir`. The setting is optional only in local mode,
which falls back to a temporary directory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripline.sources.filesystem import Folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"

_roots: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory, creating it on first use."""
    sc = spark.sparkContext
    if sc.applicationId not in _roots:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = Folder(spark, f"file:{Path(tempfile.gettempdir()).as_posix()}")
            checkpoint_dir = temp_dir.create_temporary("tripline")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
        _roots[sc.applicationId] = Folder(spark, checkpoint_dir).create_temporary(
            "tripline"
        )
    return _roots[sc.applicationId]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the application or its scope exits."""
    return f"{_scope.get() or _scratch_root(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized in the block on exit, so long-running streams do not leak storage.

    Yields a function for materializing results that must outlive the block.
    """
    root = Folder(spark, _scratch_root(spark))
    scope_dir = uuid4().hex
    outer_path = new_scratch_path(spark)
    token = _scope.set(root / scope_dir)
    try:
        yield lambda df: _write_and_read(df, f"{outer_path}/{uuid4().hex}")
    finally:
        _scope.reset(token)
        root.remove_own(scope_dir)


@contextmanager
def time_statistics(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps with statistics inside the block, so filters can skip pages.

    Spark's default timestamp type, INT96, has no statistics.
    """
    previous_value = spark.conf.get(_TIMESTAMP_TYPE_SETTING)
    if previous_value == "INT96":
        spark.conf.set(_TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if previous_value == "INT96":
            spark.conf.set(_TIMESTAMP_TYPE_SETTING, previous_value)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and read it back, cleaning up its shuffle files immediately."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Use for large results that are scanned several times."""
    return _write_and_read(df, new_scratch_path(df.sparkSession))


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` and return it with the values of `aggregates`, computed in the same pass."""
    observation = Observation()
    metrics = (
        aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
    )
    materialized = materialize(df.observe(observation, *metrics))
    return materialized, [
        observation.get[f"_{index}"] for index in range(len(aggregates))
    ]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    materialized, (row_count,) = materialize_with_metrics(df, F.count("*"))
    return materialized, row_count


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitioning and row order. Use for small results."""
    _scratch_root(df.sparkSession)
    return df.checkpoint()
