"""Helpers to limit Python worker memory, which is allocated on top of the executor heap."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless the user has already configured it.

    Spark's default suits narrow rows. With full documents, the JVM and the Python worker would each
    buffer several times that amount.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. An idle worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a capped batch size, releasing worker memory after each task."""

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from task(batches)
        release_memory()

    limit_arrow_batches(rows.sparkSession)
    return rows.mapInArrow(run_and_release_memory, schema)
