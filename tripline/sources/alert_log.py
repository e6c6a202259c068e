"""A plain-text alert log with one line per alert, readable by people and log scrapers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripline.sources.filesystem import Folder
from tripline.sources.table import Step


class AlertLog:
    """A sink with one subdirectory per step, so `cat <path>/*/*.txt` prints each alert once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._home = Folder(spark, path)

    def append(self, lines: DataFrame, step: Step) -> None:
        """Append the lines of a single text column, unless `step` is already committed."""
        step_dir = f"{step.writer}-{step.number:012d}"
        if not self._home.exists(step_dir):
            staging_dir = f".draft-{uuid4().hex}"
            lines.write.text(self._home / staging_dir)
            self._home.rename(staging_dir, step_dir)

    def last_step(self, writer: str) -> int | None:
        """Return the writer's latest committed step number, or None if there is none."""
        latest_dir = self._home.last_match(f"{writer}-*")
        return (
            None if latest_dir is None else int(latest_dir.removeprefix(f"{writer}-"))
        )

    def read(self) -> DataFrame:
        """Read all lines into an `alert_line` column."""
        paths = [self._home / name for name in self._home.names()]
        return self._spark.read.text(paths).toDF("alert_line")
