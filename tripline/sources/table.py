"""Parquet output tables that stay consistent when a job is retried or interrupted.

Data is stored in `<table>/<partition>=<value>/load=<id>/`, where any tool can read it. Spark writes
each change to a hidden staging directory, which is then moved into place. If a job stops during a
commit, a marker remains in `_pending` and the next reader or writer completes the commit. There is
no versioning or locking: a stream may append during maintenance, but only one job at a time may
overwrite rows.

A run deletes only directories that it wrote itself. Other replaced directories are moved to
`_retired` and reported by `Table.reclaimable`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.times import DAY, epoch_micros, from_epoch_micros
from tripline.sources.filesystem import Folder
from tripline.sources.scratch import materialize

# The partition value that Spark and Hive read as null.
UNTIMED = "__HIVE_DEFAULT_PARTITION__"

_LAYOUT, _MARKER = "_layout.json", "_change.json"
_LOAD, _COMPACTED = "load=", "compacted-"


class Step(NamedTuple):
    """Identifies a unit of work, such as a micro-batch. Numbers are monotonic per writer."""

    writer: str
    number: int


class Partitioning(NamedTuple):
    """Partition spec for `<name>=<value>` directories. The SQL expression must never be null."""

    name: str
    expression: str
    time: str | None = None

    @property
    def label(self) -> Column:
        """The column expression for a row's partition value."""
        return F.expr(self.expression)


def partition_by_date(time_col: str, name: str = "date") -> Partitioning:
    """Partition by the UTC date of `time_col`, with a default partition for nulls."""
    date_expr = f"date_from_unix_date(int(floor(unix_seconds({time_col}) / {DAY})))"
    return Partitioning(name, f"coalesce(string({date_expr}), '{UNTIMED}')", time_col)


def date_partition_value(timestamp: datetime) -> str:
    """Return the date partition value for `timestamp`."""
    return from_epoch_micros(epoch_micros(timestamp)).date().isoformat()


def is_earlier_day(partition_value: str, day: str) -> bool:
    """Return whether `partition_value` is a date before `day`."""
    # Dates sort lexicographically, except those after the year 9999, which start with a plus sign.
    return partition_value < day and not partition_value.startswith((UNTIMED, "+"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table:
    """A table stored at `path`. It reads as empty until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.schema = StructType.fromDDL(schema)
        self._home = Folder(spark, path)
        self._format = file_format
        self._options = dict(options or {})
        self._layout = json.dumps([schema, partitioning, file_format, self._options])
        self._own_folders: set[str] = set()

    def last_step(self, writer: str) -> int | None:
        """Return the writer's last committed step number, if any."""
        self._finish_changes()
        return self._last_step(writer)

    def has(self, step: Step | None) -> bool:
        """Return whether `step` is already committed."""
        last_committed = step and self.last_step(step.writer)
        return last_committed is not None and last_committed >= step.number

    def labels(self) -> list[str]:
        """List the partition values that have a directory, even an empty one."""
        self._finish_changes()
        prefix = f"{self.partitioning.name}="
        return [
            name[len(prefix) :]
            for name in self._home.names()
            if name.startswith(prefix)
        ]

    def days_from(self, timestamp: datetime) -> list[str]:
        """List a date-partitioned table's partitions on or after the date of `timestamp`."""
        days = (value for value in self.labels() if value != UNTIMED)
        return [
            day
            for day in days
            if not is_earlier_day(day, date_partition_value(timestamp))
        ]

    def labels_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`, bounded by its output directory count."""
        return {
            value
            for (value,) in df.select(self.partitioning.label).distinct().collect()
        }

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the load directories in `partitions` (default: all), relative to the table root."""
        self._finish_changes()
        parents = [""]
        if self.partitioning:
            partitions = self.labels() if partitions is None else sorted(partitions)
            parents = [f"{self.partitioning.name}={value}/" for value in partitions]
        entries = (
            (parent, name) for parent in parents for name in self._home.names(parent)
        )
        return [parent + name for parent, name in entries if name.startswith(_LOAD)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `partitions` (default: all). Overwriting any of them invalidates the result."""
        self._finish_changes()
        if partitions is None:
            return self.scan([""] if self._home.names() else [])
        existing = set(partitions).intersection(self.labels())
        return self.scan([f"{self.partitioning.name}={value}" for value in existing])

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **self._options
        )
        df = reader.load([self._home / name for name in folders], self._format)
        return df.select(self.schema.names)

    def append(self, df: DataFrame, step: Step | None = None) -> DataFrame:
        """Append `df` unless `step` is committed. Return it, read back from disk if written."""
        return (
            df.to(self.schema)
            if self.has(step)
            else self.scan(self._change((), df, step))
        )

    def swap(
        self, folders: Collection[str], df: DataFrame | None, step: Step | None = None
    ) -> None:
        """Replace `folders` with `df`, unless `step` is already committed."""
        if not self.has(step):
            self._change(folders, df, step)

    def swap_compacted(
        self, folders: Collection[str], df: DataFrame, step: Step | None = None
    ) -> None:
        """Like `swap`, but rebalance into few files so that `compact` need not rewrite them."""
        if not self.has(step):
            self._change(folders, self.gathered(df), step, _COMPACTED)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        step: Step | None = None,
    ) -> None:
        """Apply `transform` to `partitions` (default: all) and overwrite them with the result."""
        if not self.has(step):
            folders = self.folders(partitions)
            self._change(folders, transform(self.scan(folders)), step)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        step: Step | None = None,
    ) -> None:
        """Upsert `df`, rewriting only the affected partitions as `combine(existing, df)`."""
        if self.has(step):
            return
        partitions = None
        if self.partitioning and self.labels():
            df = materialize(df)
            partitions = self.labels_of(df)
        self.rewrite(lambda existing: combine(existing, df), partitions, step)

    def add_counts(self, counts: DataFrame, keys: Sequence[str], step: Step) -> None:
        """Upsert by `keys`, adding each non-key column to its existing value."""
        sums = [
            F.sum(name).alias(name) for name in self.schema.names if name not in keys
        ]

        def sum_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.unionByName(updates).groupBy(*keys).agg(*sums)

        self.merge(counts, sum_counts, step)

    def compact(self) -> None:
        """Compact partitions modified since their last compaction. Concurrent appends are safe."""
        loads = [folder.rpartition(_LOAD) for folder in self.folders()]
        uncompacted = {
            parent for parent, _, load_id in loads if not load_id.startswith(_COMPACTED)
        }
        if folders := ["".join(parts) for parts in loads if parts[0] in uncompacted]:
            self.swap_compacted(folders, self.scan(folders))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that one task writes a small partition and many write a large one."""
        if not self.partitioning:
            return df.hint("rebalance")
        name = self.partitioning.name
        return (
            df.withColumn(name, self.partitioning.label)
            .hint("rebalance", name)
            .drop(name)
        )

    def reclaimable(self, abandoned_after_seconds: float = 7 * DAY) -> dict[str, int]:
        """Return the size in bytes of each retired directory and abandoned staging directory."""
        root = self._home
        staged = (f"_drafts/{name}" for name in root.names("_drafts"))
        unused = [
            name for name in staged if root.age_seconds(name) >= abandoned_after_seconds
        ]
        unused += [f"_retired/{name}" for name in root.names("_retired")]
        return {root / name: root.size(name) for name in unused}

    def _change(
        self,
        replaced: Collection[str],
        df: DataFrame | None,
        step: Step | None,
        load_prefix: str = "new-",
    ) -> list[str]:
        """Stage and commit a change, and return the directories that it adds."""
        load_id = f"{load_prefix}{uuid4().hex}"
        added = [] if df is None else self._write(df.to(self.schema), load_id)
        if not self._home.exists(_LAYOUT):
            self._home.create_text(_LAYOUT, self._layout)
        manifest = json.dumps([list(replaced), added, step])
        self._home.write_text(f"_drafts/{load_id}/{_MARKER}", manifest)
        self._own_folders.update(added, [f"_pending/{load_id}"])
        self._home.move(f"_drafts/{load_id}", f"_pending/{load_id}")
        self._finish_changes()
        return added

    def _write(self, df: DataFrame, load_id: str) -> list[str]:
        """Write `df` to staging and return its target directories (none if `df` is empty)."""
        staging = f"_drafts/{load_id}/rows"
        if self.partitioning:
            name = self.partitioning.name
            output = df.withColumn(name, self.partitioning.label)
            output.write.save(
                self._home / staging, self._format, partitionBy=name, **self._options
            )
            return [
                f"{partition}/{_LOAD}{load_id}"
                for partition in self._home.names(staging)
            ]
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.save(self._home / staging, self._format, **self._options)
        return [f"{_LOAD}{load_id}"] if observation.get["rows"] else []

    def _finish_changes(self) -> None:
        """Complete pending commits from their markers, skipping moves already applied."""
        for load_id in self._home.names("_pending"):
            pending = f"_pending/{load_id}"
            with self._home.unless_gone(f"{pending}/{_MARKER}"):
                replaced, added, step = json.loads(
                    self._home.read_text(f"{pending}/{_MARKER}")
                )
                for folder in replaced:
                    self._retire(folder, load_id)
                for folder in added:
                    self._home.move(
                        f"{pending}/rows/{folder.rpartition('/')[0]}", folder
                    )
                if step:
                    self._mark_done(Step(*step))
            self._retire(pending, load_id)

    def _retire(self, folder: str, load_id: str) -> None:
        if folder in self._own_folders:
            self._home.remove_own(folder)
            self._own_folders.remove(folder)
        else:
            self._home.move(folder, f"_retired/{load_id}/{folder}")

    def _last_step(self, writer: str) -> int | None:
        return max(map(int, self._home.names(f"_steps/{writer}")), default=None)

    def _mark_done(self, step: Step) -> None:
        """Record the last committed step as the name of one empty directory per writer."""
        last_committed = self._last_step(step.writer)
        folder = f"_steps/{step.writer}"
        if last_committed is None:
            self._home.create_folder(f"{folder}/{step.number}")
        elif last_committed < step.number:
            self._home.move(f"{folder}/{last_committed}", f"{folder}/{step.number}")


def open_table(spark: SparkSession, path: str) -> Table:
    """Open a previously written table using its stored schema and layout."""
    root = Folder(spark, path)
    if not root.exists(_LAYOUT):
        raise FileNotFoundError(f"{path} holds no table")
    schema, partitioning, *storage_args = json.loads(root.read_text(_LAYOUT))
    return Table(
        spark, path, schema, partitioning and Partitioning(*partitioning), *storage_args
    )
