"""Job state persisted between steps."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripline.sources.filesystem import Folder
from tripline.sources.table import Step


class StateStore:
    """Versioned rows and metadata, one numbered directory per step. Only the latest is read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._home = Folder(spark, path)
        self._own_folder: str | None = None

    def _last(self) -> tuple[str | None, dict[str, Any]]:
        version = max(self._home.names(), default=None)
        if version is None:
            return None, {"steps": {}, "notes": {}, "schema": None}
        return version, json.loads(self._home.read_text(f"{version}/_state.json"))

    def has(self, step: Step) -> bool:
        """Return whether `step` has been committed."""
        return self._last()[1]["steps"].get(step.writer, step.number - 1) >= step.number

    def notes(self) -> dict[str, Any]:
        """Return the latest value of each metadata key."""
        return self._last()[1]["notes"]

    def rows(self) -> DataFrame | None:
        """Return the latest version's rows, or None if it has no saved DataFrame."""
        version, state = self._last()
        if state["schema"] is None:
            return None
        schema = StructType.fromJson(state["schema"])
        return self._spark.read.schema(schema).parquet(self._home / version)

    def save(
        self, step: Step | None, df: DataFrame | None = None, **notes: Any
    ) -> None:
        """Atomically replace the rows and merge `notes` into the metadata.

        The previous version written by this instance is deleted.
        """
        (version, state), staging_dir = self._last(), f"_draft-{uuid4().hex}"
        if df is not None:
            df.write.parquet(self._home / staging_dir)
        new_state = {
            "steps": state["steps"] | dict([step] if step else []),
            "notes": state["notes"] | notes,
            "schema": None if df is None else df.schema.jsonValue(),
        }
        self._home.write_text(f"{staging_dir}/_state.json", json.dumps(new_state))
        next_version = f"{int(version or 0) + 1:012d}"
        if not self._home.rename(staging_dir, next_version):
            raise RuntimeError(f"another job is using {self._home.path}")
        if self._own_folder:
            self._home.remove_own(self._own_folder)
        self._own_folder = next_version
