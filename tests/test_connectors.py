"""Tests for the JDBC log table on embedded Derby and for Kafka conversions without a broker.

All URLs and credentials are dummy values.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import InjectedFailure, row_multiset, fail_once, get_physical_plan
from tripline.functions.times import timestamp_lit, utc
from tripline.operators.records import read_records
from tripline.sources import topics
from tripline.sources.datasets import LOG_COLUMNS, LOG_SCHEMA, MESSAGE_SCHEMA
from tripline.sources.jdbc import Connection, Database, DatabaseLogTable
from tripline.sources.table import Step

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key string, value binary>>"
)
# Stub JDBC driver that accepts URLs with its own subprotocol and delegates to embedded Derby.
STUB_CONNECTOR = """
import java.sql.*;
import java.util.Properties;
public class Stub implements Driver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:Stub:"); }
    public Connection connect(String url, Properties info) throws SQLException {
        if (!acceptsURL(url)) return null;
        return DriverManager.getConnection(url.replaceFirst("Stub", "derby"), info);
    }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties info) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""


@pytest.fixture(scope="module")
def database(spark):
    credentials = {"user": "tester", "password": "none"}
    return replace(Database.embedded(spark), options=credentials, connections=8)


@pytest.fixture
def records(spark, odd_dir):
    return read_records(spark, odd_dir)


def test_append_is_exactly_once_despite_failure_task_retry_and_replay(
    spark, database, records
):
    table = DatabaseLogTable(spark, database, "troubled")
    write = table._write
    faults = ["fail half way", "write some rows twice"]

    def faulty_write(df, *args):
        fault = faults.pop(0) if faults else None
        if fault:
            write(df.limit(100), *args)
        if fault == "fail half way":
            raise InjectedFailure
        write(df, *args)

    table._write = faulty_write
    with pytest.raises(InjectedFailure):
        table.append(records, Step("stream", 0))
    table.append(records, Step("stream", 0))
    reopened = DatabaseLogTable(spark, database, "troubled")
    for batch_id in (0, 1):
        reopened.append(records, Step("stream", batch_id))
    assert row_multiset(reopened.logs()) == row_multiset(
        records.union(records).select(*LOG_COLUMNS)
    )


def test_retention_keeps_cutoff_future_and_null_timestamps(spark, database):
    cutoff = utc("2025-05-24 12:00:00")
    times = [utc("2025-05-24 11:59:59"), cutoff, utc("2026-05-26"), None]
    rows = [
        ("ERROR ", "", "é" * 70_000, time, msg_id) for msg_id, time in enumerate(times)
    ]
    table = DatabaseLogTable(spark, database, "expiring")
    table.append(
        spark.createDataFrame(rows, f"{LOG_SCHEMA}, msg_id bigint"), Step("stream", 0)
    )
    table.delete_before(cutoff)
    assert row_multiset(table.logs()) == {row[:4]: 1 for row in rows[1:]}
    assert table.logs().where("log_level = 'ERROR'").isEmpty()
    recent_df = table.logs().where(F.col("log_ts") > timestamp_lit(cutoff))
    assert recent_df.count() == 1 and "GreaterThan(log_ts" in get_physical_plan(
        recent_df
    )


def test_external_table_supports_read_retention_and_append(spark, database, records):
    logs = records.select(*LOG_COLUMNS)
    cutoff = utc("2025-06-11")
    external_df = logs.withColumnRenamed("log_ts", "timestamp")
    external_df.write.jdbc(database.url, "theirs", properties=dict(database.options))
    table = DatabaseLogTable(spark, database, "theirs", time_column="timestamp")
    table.delete_before(cutoff)
    retained_df = logs.where(
        F.isnull("log_ts") | (F.col("log_ts") >= timestamp_lit(cutoff))
    )
    assert row_multiset(table.logs()) == row_multiset(
        retained_df
    ) and "numPartitions=8" in get_physical_plan(table.logs())
    for _ in range(2):
        table.append(records, Step("stream", 0))
    stored_df = spark.read.jdbc(
        database.url, "theirs", properties=dict(database.options)
    )
    assert stored_df.columns == external_df.columns and row_multiset(
        stored_df
    ) == row_multiset(retained_df.union(logs))
    with database.connect(spark) as connection:
        assert connection.is_indexed("theirs", "timestamp")
    with pytest.raises(ValueError, match="plain names"):
        DatabaseLogTable(spark, database, "theirs; --")


def test_failed_transaction_rolls_back(spark, database, records, monkeypatch):
    table = DatabaseLogTable(spark, database, "unfinished")
    update = Connection.update
    fail_once_update = fail_once(update)

    def faulty_update(connection, sql, *values):
        is_step_insert = sql.startswith("INSERT INTO unfinished_steps")
        return (fail_once_update if is_step_insert else update)(
            connection, sql, *values
        )

    monkeypatch.setattr(Connection, "update", faulty_update)
    with pytest.raises(InjectedFailure):
        table.append(records, Step("stream", 0))
    assert table.figures() == (0, 0, None)
    table.append(records, Step("stream", 0))
    assert table.figures().rows == records.count()


@pytest.mark.parametrize("name", ["Named", "Unnamed"])
def test_retention_loads_jdbc_driver_from_context_class_loader(
    spark, records, tmp_path, name
):
    database = Database.embedded(spark)
    DatabaseLogTable(spark, database).load(records)
    # As with --jars, the driver class is visible only to the thread's context class loader.
    java = spark._jvm.java
    thread = spark._jvm.Thread.currentThread()
    (tmp_path / "META-INF" / "services").mkdir(parents=True)
    (tmp_path / "META-INF" / "services" / "java.sql.Driver").write_text(name)
    original_loader = thread.getContextClassLoader()
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(STUB_CONNECTOR.replace("Stub", name))
    classpath = spark.sparkContext._gateway.new_array(java.net.URL, 1)
    classpath[0] = java.io.File(str(tmp_path)).toURI().toURL()
    thread.setContextClassLoader(
        java.net.URLClassLoader(classpath, compiler.getClassLoader())
    )
    try:
        url = database.url.replace("derby", name, 1)
        stub_database = Database(url, {"driver": name} if name == "Named" else {})
        deleted_count = DatabaseLogTable(spark, stub_database).delete_before(
            utc("2030-01-01")
        )
    finally:
        thread.setContextClassLoader(original_loader)
    assert deleted_count == records.dropna(subset="log_ts").count()


def test_database_reads_session_config_and_hides_secrets_in_repr(spark):
    session = spark.newSession()
    session.conf.set("spark.tripline.jdbc.url", "jdbc:postgresql://db.invalid/logs")
    session.conf.set("spark.tripline.jdbc.password", "made-up")
    database = Database.of_session(session)
    assert database == Database(
        "jdbc:postgresql://db.invalid/logs", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)


def test_kafka_urls_are_parsed_into_options():
    url = "kafka://a.invalid:9092,b.invalid:9092/logs"
    brokers = {"kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092"}
    assert topics.kafka_sink_options(url) == brokers | {"topic": "logs"}
    assert topics.kafka_source_options(url, 500) == brokers | {
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "500000",
    }
    custom_options = topics.kafka_source_options(
        f"{url}?startingOffsets=latest&minPartitions=9"
    )
    assert (custom_options["subscribe"], custom_options["startingOffsets"]) == (
        "logs",
        "latest",
    )
    assert custom_options["minPartitions"] == "9"
    with pytest.raises(ValueError):
        topics.kafka_source_options("kafka://a.invalid:9092")


def test_kafka_rows_convert_to_and_from_messages(spark):
    time = utc("2025-06-09 12:00:00.5")
    headers = [
        [("trace", b"x"), ("producer_id", b"7")],
        [("producer_id", b"unknown")],
        [],
        None,
    ]
    rows = [(None, b"{}", "logs", n % 2, n // 2, time, 1, headers[n]) for n in range(4)]
    messages = topics.from_kafka(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert ", ".join(" ".join(column) for column in messages.dtypes) == MESSAGE_SCHEMA
    assert [row[1:] for row in sorted(row_multiset(messages))] == [
        (n % 2, n // 2, time, None, 7 if n == 0 else None, b"{}") for n in range(4)
    ]
    assert topics.to_kafka(messages).dtypes == [("value", "binary")]
