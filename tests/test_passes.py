"""Tests that streaming and table maintenance jobs avoid redundant scans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from types import SimpleNamespace
from uuid import uuid4

import pytest

from tests.support import InjectedFailure, row_multiset, fail_once
from tripline.functions.times import utc
from tripline.operators.timeline import Timeline
from tripline.operators.trailing import (
    AlertRule,
    materialize_error_arrivals,
    count_unexpired,
)
from tripline.plans.store.retention import tidy
from tripline.sources.state import StateStore
from tripline.sources.table import Step, Table, partition_by_date
from tripline.streaming.monitor import ErrorWindow, TrailingMonitor
from tripline.streaming.ordering import ReadOrderBuffer, ReorderBuffer

NUM_ROWS = 4_000
TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
NOOP_JOB = SimpleNamespace(columns="log_level string", process=lambda *_: None)


@pytest.fixture
def session(spark):
    """Return a session that writes Spark's default INT96 timestamps, which have no statistics."""
    session = spark.newSession()
    session.conf.set(TIMESTAMP_TYPE_CONF, "INT96")
    return session


@pytest.fixture
def records(session):
    """Return one record per second across four partitions; every tenth record is an error."""
    return session.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id AS msg_id",
        "timestamp_seconds(id) AS arrived_at",
        "timestamp_seconds(id) AS log_ts",
        "if(id % 10 = 0, 'ERROR', 'INFO') AS log_level",
    )


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its Spark jobs read from files and ranges."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def test_reorder_buffer_scans_batch_once(session, records, tmp_path):
    buffer = ReorderBuffer(session, str(tmp_path), NOOP_JOB)
    assert (
        count_rows_read(session, lambda: buffer.process(records, Step("a", 0)))
        == NUM_ROWS
    )


def test_trailing_counts_scan_input_twice(session, records):
    arrivals = materialize_error_arrivals(records, 99)
    counts = count_unexpired(arrivals, Timeline(arrivals))
    actual = Counter()
    rows_read = count_rows_read(
        session, lambda: actual.update(row_multiset(counts["msg_id", "error_count"]))
    )
    assert actual == Counter(
        (msg_id, min(msg_id // 10 + 1, 10)) for msg_id in range(NUM_ROWS)
    )
    assert rows_read == 2 * NUM_ROWS


@pytest.mark.parametrize("keys", [[], ["producer_id"]])
def test_counts_carry_over_time_slices_without_errors(session, records, keys):
    error_ids = (0, 1, 2, 1_500, 3_100)
    producers = (None, 1, 1, 2)
    records = records.drop("log_level").selectExpr(
        "*",
        f"if(msg_id IN {error_ids}, 'ERROR', 'INFO') AS log_level",
        "array(NULL, 1L, 1L, 2L)[int(msg_id % 4)] AS producer_id",
    )
    carryover_df = records.where("msg_id = 3").selectExpr(
        *keys, "timestamp_seconds(2000) AS expires_at", "7L AS error_count"
    )
    arrivals = materialize_error_arrivals(records, 1_000, keys)
    counts = count_unexpired(
        arrivals, Timeline(arrivals, keys, slices=32), carried=carryover_df
    )

    def get_expected_count(msg_id: int) -> int:
        unexpired_ids = [
            error_id for error_id in error_ids if error_id <= msg_id <= error_id + 1_000
        ]
        unexpired_ids += [3] * 7 if msg_id <= 2_000 else []
        return sum(
            not keys or producers[error_id % 4] == producers[msg_id % 4]
            for error_id in unexpired_ids
        )

    assert row_multiset(counts["msg_id", "error_count"]) == Counter(
        (n, get_expected_count(n)) for n in range(NUM_ROWS)
    )


def test_window_advances_without_reading_expired_errors(session, records, tmp_path):
    window = ErrorWindow(session, str(tmp_path), 99)
    batch = window.evaluate(records)
    assert (
        count_rows_read(session, lambda: window.advance(batch, Step("a", 0)))
        <= NUM_ROWS / 4
    )
    assert row_multiset(window.rows().select("error_count")) == {(1,): 10}
    assert session.conf.get(TIMESTAMP_TYPE_CONF) == "INT96"


def test_maintenance_rewrites_cutoff_partition_once(session, records, tmp_path):
    schema = "msg_id bigint, arrived_at timestamp"
    table = Table(session, str(tmp_path), schema, partition_by_date("arrived_at"))
    table.append(records)
    assert (
        count_rows_read(session, lambda: tidy([table], utc("1970-01-02 00:01:00")))
        == NUM_ROWS
    )
    assert row_multiset(table.read().select("msg_id")) == Counter(
        (msg_id,) for msg_id in range(60, NUM_ROWS)
    )
    assert len(table.read().inputFiles()) == 1


def test_buffered_monitor_handles_empty_retried_and_edge_case_batches(
    session, tmp_path, monkeypatch
):
    rows = [
        (1, 1, "ERROR"),
        (1, 1, "ERROR"),
        (None, 2, "error"),
        (3, None, "ERROR"),
        (4, 4, None),
    ]
    records = session.createDataFrame(
        rows, "msg_id bigint, at bigint, log_level string"
    )
    time_exprs = (
        "timestamp_seconds(at) AS arrived_at",
        "timestamp_seconds(at) AS log_ts",
    )
    records = records.selectExpr("msg_id", "log_level", *time_exprs)
    monitor = TrailingMonitor(session, str(tmp_path), AlertRule(1, 60))
    buffer = ReorderBuffer(session, str(tmp_path), monitor)
    monkeypatch.setattr(StateStore, "save", fail_once(StateStore.save, on_call=2))
    buffer.process(records.limit(0), Step("a", 0))
    with pytest.raises(InjectedFailure):
        buffer.process(records, Step("a", 1))
    buffer.process(records, Step("a", 1))
    buffer.flush()
    assert row_multiset(monitor.read()["msg_id", "error_count"]) == Counter(
        [(1, 1), (1, 2), (4, 3)]
    )


def test_read_order_buffer_avoids_extra_scans_for_watermark_and_pending_rows(
    session, records, tmp_path
):
    session.conf.set("parquet.page.row.count.limit", "100")
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "100")
    buffer = ReadOrderBuffer(session, str(tmp_path), NOOP_JOB)
    batch_df = records.selectExpr("*", "arrived_at AS read_at")
    # One scan each for the source, slice boundaries, per-slice maxima, watermarks and join.
    assert (
        count_rows_read(session, lambda: buffer.process(batch_df, Step("a", 0)))
        < 5.5 * NUM_ROWS
    )
    expected_pending = Counter((msg_id,) for msg_id in range(NUM_ROWS - 122, NUM_ROWS))
    assert row_multiset(buffer.waiting.read().select("msg_id")) == expected_pending


def test_read_order_buffer_handles_nulls_duplicate_ids_and_split_polls(
    session, tmp_path
):
    buffer = ReadOrderBuffer(session, str(tmp_path), NOOP_JOB)
    batches = [
        [],
        [(1, 0, None), (2, 500, 500), (3, None, 500), (4, 900, 900)],
        [(5, 600, 900), (6, 100, 900), (6, 850, 900), (None, 880, 901), (7, 700, 901)],
    ]
    time_exprs = (
        "timestamp_seconds(arrival) AS arrived_at",
        "timestamp_seconds(poll) AS read_at",
    )
    for batch_id, rows in enumerate(batches):
        batch_df = session.createDataFrame(
            rows, "msg_id bigint, arrival bigint, poll bigint"
        )
        buffer.process(batch_df.selectExpr("msg_id", *time_exprs), Step("a", batch_id))
    assert row_multiset(buffer.late.read().select("msg_id")) == {(6,): 2, (7,): 1}
    assert row_multiset(buffer.waiting.read().select("msg_id")) == {(4,): 1, (None,): 1}
