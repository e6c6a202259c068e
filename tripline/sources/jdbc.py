"""JDBC source and sink for a log table in a relational database.

Executors read and write rows directly. The driver only issues SQL statements that run inside the
database.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from tripline.sources.datasets import LOG_COLUMNS, LOG_SCHEMA
from tripline.sources.scratch import materialize_with_metrics, new_scratch_path
from tripline.sources.table import Step, empty_dataframe

SETTINGS_PREFIX = "spark.tripline.jdbc."

_WRITE_ATTEMPTS = 3
_BATCH_SIZE_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
_WRITER_TYPE = "writer VARCHAR(100)"
_DELETE_SPAN = timedelta(hours=6)
# A scratch database is discarded on application exit, so it does not need to sync to disk.
_EMBEDDED_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.checkpointInterval": "128000000",
}


class Connection:
    """A JDBC connection that replaces double quotes in SQL with the database's identifier quote."""

    def __init__(self, spark: SparkSession, jdbc_connection):
        self._timestamp = spark._jvm.java.sql.Timestamp
        self._link = jdbc_connection
        self._quote = jdbc_connection.getMetaData().getIdentifierQuoteString()

    def _prepare(self, sql: str, params: tuple):
        statement = self._link.prepareStatement(sql.replace('"', self._quote))
        for index, value in enumerate(params, 1):
            if isinstance(value, datetime):
                seconds, micros = divmod(epoch_micros(value), MICROS_PER_SECOND)
                value = self._timestamp(seconds * 1_000)
                value.setNanos(micros * 1_000)
            statement.setObject(index, value)
        return closing(statement)

    def update(self, sql: str, *params: object) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepare(sql, params) as statement:
            return statement.executeUpdate()

    def value(self, sql: str, *params: object) -> int | datetime | None:
        """Execute an aggregate query and return its scalar integer or timestamp result."""
        with self._prepare(sql, params) as statement:
            result_set = statement.executeQuery()
            scalar = result_set.getObject(1) if result_set.next() else None
            if scalar is None or isinstance(scalar, int):
                return scalar
            ts = result_set.getTimestamp(1)
            return from_epoch_micros(
                ts.getTime() // 1_000 * MICROS_PER_SECOND + ts.getNanos() // 1_000
            )

    def is_indexed(self, table: str, column: str) -> bool:
        """Return whether `column` is the leading column of an index on `table`."""
        metadata = self._link.getMetaData()
        table = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        table = table.lower() if metadata.storesLowerCaseIdentifiers() else table
        schema, _, name = table.rpartition(".")
        with closing(
            metadata.getIndexInfo(None, schema or None, name, False, True)
        ) as index_info:
            while index_info.next():
                is_leading_column = index_info.getInt("ORDINAL_POSITION") == 1
                if is_leading_column and index_info.getString("COLUMN_NAME") == column:
                    return True
        return False

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a transaction, committing on success and rolling back on error."""
        self._link.setAutoCommit(False)
        try:
            yield
            self._link.commit()
        finally:
            self._link.rollback()
            self._link.setAutoCommit(True)


@dataclass(frozen=True)
class Database:
    """A JDBC URL with Spark JDBC options such as `user`, `password` and `driver`.

    Unless `indexed` is False, a timestamp index is created on any log table that lacks one.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    indexed: bool = True
    _found: dict[str, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by `spark.tripline.jdbc.<option>`, or an embedded one."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return (
            cls(options.pop("url"), options)
            if "url" in options
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in scratch space, accessible only to this process."""
        scheme, _, db_path, *_ = urlparse(new_scratch_path(spark), "file")
        if spark.sparkContext.master.partition("[")[0] != "local" or scheme != "file":
            raise RuntimeError(
                f"an embedded database needs local mode: set {SETTINGS_PREFIX}url"
            )
        jvm_props = spark._jvm.System.getProperties()
        jvm_props.putIfAbsent("derby.stream.error.file", f"{db_path}.log")
        database = cls(f"jdbc:derby:{db_path};create=true", connections=2)
        # Derby reads these at database startup. They must not leak into databases opened later.
        added_keys = [
            kv[0] for kv in _EMBEDDED_SETTINGS.items() if not jvm_props.putIfAbsent(*kv)
        ]
        try:
            with database.connect(spark):
                return database
        finally:
            for key in added_keys:
                jvm_props.remove(key)

    def properties(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark JDBC options, searching the launch JARs for a driver if none is set."""
        options = {
            "numPartitions": str(self.connections),
            **_BATCH_SIZE_OPTIONS,
            **self.options,
        }
        if "driver" not in options and not self._found:
            java = spark._jvm.java
            drivers = java.util.ServiceLoader.load(
                java.lang.Class.forName("java.sql.Driver")
            )
            for (
                driver
            ) in spark._jvm.org.apache.commons.collections4.IterableUtils.toList(
                drivers
            ):
                if driver.acceptsURL(self.url):
                    self._found.setdefault("driver", driver.getClass().getName())
        return self._found | options

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        """Connect through Spark's connection factory, so the same JARs and options apply."""
        sql = spark._jvm.org.apache.spark.sql
        properties = spark._jvm.PythonUtils.toScalaMap(self.properties(spark))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        factory = sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options)
        with closing(factory.apply(-1)) as jdbc_connection:
            yield Connection(spark, jdbc_connection)


class TableStats(NamedTuple):
    """A log table's row count, null timestamp count and earliest timestamp."""

    rows: int
    untimed: int
    oldest: datetime | None


class DatabaseLogTable:
    """A database table `name` with the four log columns, storing `log_ts` as `time_column`.

    Parallel inserts are not atomic and a task may run twice, so each step is first written to the
    staging table `<name>_stage`. Once staging is complete, one transaction copies the rows to the
    log table and records the step in `<name>_steps`. The log table needs no key or extra columns,
    and other applications may write to it. Only one stream at a time may append through this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str = "all_logs",
        time_column: str = "log_ts",
    ):
        if not all(part.isidentifier() for part in (*name.split("."), time_column)):
            raise ValueError(f"expected plain names, got {name!r} and {time_column!r}")
        self._spark = spark
        self._database = database
        self._time = time_column
        self._name = name
        self._stage = f"{name}_stage"
        self._ledger = f"{name}_steps"
        self._is_created = False

    def load(self, logs: DataFrame) -> None:
        """Create only the log table and load `logs` into it. The table must not already exist."""
        self._save(logs.select(*LOG_COLUMNS), self._name, "errorifexists")

    def create(self) -> None:
        """Create the tables and the index if they do not exist."""
        if self._is_created:
            return
        for name, schema, options in [
            (self._name, LOG_SCHEMA, {}),
            (self._stage, f"{LOG_SCHEMA}, part int", {}),
            (
                self._ledger,
                "writer string, step bigint",
                {"createTableColumnTypes": _WRITER_TYPE},
            ),
        ]:
            empty_df = empty_dataframe(self._spark, StructType.fromDDL(schema))
            self._save(empty_df, name, "ignore", **options)
        with self._database.connect(self._spark) as connection:
            self._index(connection)
        self._is_created = True

    def append(self, records: DataFrame, step: Step) -> None:
        """Append records exactly once, even if the step is retried."""
        self.create()
        columns = ", ".join(f'"{name}"' for name in (*LOG_COLUMNS[:-1], self._time))
        writer_clause = f'FROM {self._ledger} WHERE "writer" = ?'
        with self._database.connect(self._spark) as connection:
            if connection.value(
                f'SELECT COUNT(*) {writer_clause} AND "step" >= ?', *step
            ):
                return
            self._fill_stage(connection, records)
            with connection.transaction():
                connection.update(
                    f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {self._stage}"
                )
                connection.update(f"DELETE {writer_clause}", step.writer)
                connection.update(f"INSERT INTO {self._ledger} VALUES (?, ?)", *step)
            connection.update(f"TRUNCATE TABLE {self._stage}")

    def delete_before(self, cutoff: datetime) -> int:
        """Delete rows older than `cutoff` in the database and return the number deleted.

        Rows with a null timestamp are retained. With an index, rows are deleted oldest first, a few
        hours per transaction, so locks are short-lived and an interrupted run keeps its progress.
        """
        expired_clause = f'FROM {self._name} WHERE "{self._time}" < ?'
        deleted_count = 0
        with self._database.connect(self._spark) as connection:
            if not self._index(connection):
                return connection.update(f"DELETE {expired_clause}", cutoff)
            while min_ts := connection.value(
                f'SELECT MIN("{self._time}") {expired_clause}', cutoff
            ):
                batch_end = min(min_ts + _DELETE_SPAN, cutoff, key=epoch_micros)
                deleted_count += connection.update(
                    f"DELETE {expired_clause}", batch_end
                )
        return deleted_count

    def figures(self) -> TableStats:
        """Query the database for the table's statistics."""
        with self._database.connect(self._spark) as connection:
            row_count, non_null_count, min_ts = (
                connection.value(f"SELECT {aggregate} FROM {self._name}")
                for aggregate in (
                    "COUNT(*)",
                    f'COUNT("{self._time}")',
                    f'MIN("{self._time}")',
                )
            )
        return TableStats(row_count, row_count - non_null_count, min_ts)

    def logs(self) -> DataFrame:
        """Read the table. Filters on `log_ts` are pushed down; filters on text run in Spark."""
        # Use percentiles as partition bounds. Outliers from 1970 would leave most partitions empty.
        dialect = self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._database.url
        )
        date_expr = f"CAST({dialect.quoteIdentifier(self._time)} AS DATE)"
        counts_query = f"(SELECT {date_expr} AS d, COUNT(*) AS n FROM {self._name} GROUP BY {date_expr}) days"
        bound_expr = "date_from_unix_date(int(percentile(unix_date(d), {}, bigint(n))))"
        low, high = (
            self._load(counts_query)
            .selectExpr(bound_expr.format(0.02), bound_expr.format(0.98))
            .first()
        )
        bounds = low and {
            "lowerBound": str(low),
            "upperBound": str(high + timedelta(days=1)),
        }
        df = self._load(
            self._name, **({"partitionColumn": self._time, **bounds} if low else {})
        )
        # The database may ignore case or padding, so block predicate pushdown with a no-op concat.
        text_columns = (
            F.concat(name, F.lit("")).alias(name) for name in LOG_COLUMNS[:-1]
        )
        return df.select(*text_columns, F.col(self._time).alias("log_ts"))

    def _index(self, connection: Connection) -> bool:
        """Create the timestamp index if it is missing and allowed. Return whether it now exists."""
        if connection.is_indexed(self._name, self._time):
            return True
        if self._database.indexed:
            index_name = f"{self._name.replace('.', '_')}_by_time"
            connection.update(
                f'CREATE INDEX {index_name} ON {self._name} ("{self._time}")'
            )
        return self._database.indexed

    def _fill_stage(self, connection: Connection, records: DataFrame) -> None:
        """Stage each record exactly once, rewriting any partition whose task ran twice."""
        partitions = range(self._database.connections)
        partition_col = F.pmod(
            F.monotonically_increasing_id() + F.spark_partition_id(), len(partitions)
        )
        df, expected_counts = materialize_with_metrics(
            records.select(*LOG_COLUMNS, partition_col.cast("int").alias("part")),
            *(F.count_if(F.col("part") == i) for i in partitions),
        )
        connection.update(f"TRUNCATE TABLE {self._stage}")
        partition_clause = f'FROM {self._stage} WHERE "part" = ?'
        pending = list(partitions)
        for _ in range(_WRITE_ATTEMPTS):
            self._write(
                df.where(F.col("part").isin(pending)).repartitionById(
                    len(partitions), "part"
                )
            )
            if connection.value(f"SELECT COUNT(*) FROM {self._stage}") == sum(
                expected_counts
            ):
                return
            staged_counts = [
                connection.value(f"SELECT COUNT(*) {partition_clause}", i)
                for i in partitions
            ]
            pending = [i for i in partitions if staged_counts[i] != expected_counts[i]]
            for i in pending:
                connection.update(f"DELETE {partition_clause}", i)
        raise RuntimeError(
            f"{self._stage} never held exactly the {sum(expected_counts)} rows of a step"
        )

    def _write(self, df: DataFrame) -> None:
        self._save(df, self._stage, "append")

    def _save(self, df: DataFrame, name: str, mode: str, **options: str) -> None:
        df = df.withColumnRenamed("log_ts", self._time)
        url = self._database.url
        df.write.jdbc(url, name, mode, options | self._database.properties(self._spark))

    def _load(self, name: str, **options: str) -> DataFrame:
        properties = options | self._database.properties(self._spark)
        return self._spark.read.jdbc(self._database.url, name, properties=properties)
