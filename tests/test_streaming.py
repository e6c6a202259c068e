"""Tests that streaming results are unaffected by batch boundaries, restarts and batch replays."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path
from time import sleep
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import samples
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    row_multiset,
    expected,
    fail_once,
    to_tuples,
)
from tripline import jobs
from tripline.operators.joins import ROWS_PER_SALT_SETTING
from tripline.operators.patterns import PatternRules
from tripline.operators.records import parse_messages, read_records
from tripline.operators.trailing import AlertRule
from tripline.plans.learning.incidents import IncidentDetector
from tripline.sources.console import Console
from tripline.sources.datasets import SCHEMAS, read_table, stream_files
from tripline.sources.filesystem import Folder
from tripline.sources.table import Step
from tripline.sources.topics import read_topic
from tripline.streaming.ingest import FirstDeliveries, filter_error_records
from tripline.streaming.live import LiveMonitor
from tripline.streaming.monitor import (
    ErrorWindow,
    ProducerMonitor,
    TrailingMonitor,
    TransitionMonitor,
)
from tripline.streaming.ordering import ReadOrderBuffer, ReorderBuffer
from tripline.streaming.patterns import BurstAlerts, NewTemplates, PatternAlerts
from tripline.streaming.runner import start, start_parquet_sink, to_records
from tripline.streaming.scores import IncidentScores
from tripline.streaming.summaries import HourlySummary, WindowCounts
from tripline.streaming.timeouts import ErrorBursts, PaymentWatch, SilenceWatch


class TopicFeeder:
    """Write messages to a file-based topic in three batches, sorted by `order` if given."""

    def __init__(
        self, spark, folder: Path, data_dir: str, table="log_topic", order="arrived_at"
    ):
        self._topic = folder / "topic"
        self.progress = str(folder / "progress")
        self.output = str(folder / "output")
        self._topic.mkdir()
        self.messages = stream_files(
            spark, str(self._topic), SCHEMAS[table], files_per_batch=1
        )
        self.records = to_records(self.messages)
        messages = pq.read_table(f"{data_dir}/{table}.parquet")
        if order:
            messages = messages.sort_by([(order, "ascending"), ("msg_id", "ascending")])
        # The first boundary splits messages with equal timestamps; the second splits an error burst.
        boundaries = [int(len(messages) * fraction) for fraction in (0, 0.45, 0.8, 1)]
        self._parts = [
            messages[start_idx:end_idx] for start_idx, end_idx in pairwise(boundaries)
        ]

    def deliver(self, *batch_ids: int) -> None:
        for batch_id in batch_ids:
            file = self._topic / f"{batch_id}.parquet"
            pq.write_table(self._parts[batch_id], file)
            os.utime(file, (batch_id, batch_id))

    def run_with_a_stop(self, start_query) -> None:
        """Simulate a crash before the second batch is committed, then restart the query."""
        self.deliver(0, 1)
        start_query().awaitTermination()
        for name in ("1", ".1.crc"):
            Path(self.progress, "commits", name).unlink()
        self.deliver(2)
        start_query().awaitTermination()

    def run(self, process_batch, stream_df=None) -> None:
        self.run_with_a_stop(
            lambda: start(stream_df or self.records, process_batch, self.progress)
        )


@pytest.fixture
def feed(spark, tmp_path, odd_dir):
    return TopicFeeder(spark, tmp_path, odd_dir)


@pytest.fixture(params=["arrived_at", "topic_partition", None])
def cut_feed(request, spark, tmp_path, odd_dir):
    """Return a feeder that batches the topic by arrival time, by partition or in random order."""
    return TopicFeeder(spark, tmp_path, odd_dir, order=request.param)


@pytest.fixture
def rules(spark, odd_dir):
    return PatternRules(read_table(spark, odd_dir, "pattern_rules"))


def test_input_table_can_be_a_directory_of_unordered_files(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "log_topic")
    messages.repartition(3).write.parquet(str(tmp_path / "log_topic.parquet"))
    alerts = jobs.trailing_alert_monitor(spark, str(tmp_path))
    assert_matches_sql(alerts, "trailing_alert_monitor", odd_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (TrailingMonitor, "trailing_alert_monitor"),
        (ProducerMonitor, "stream_producer_alerts"),
        (TransitionMonitor, "stream_alert_transitions"),
    ],
)
def test_monitors_recover_from_failure_between_alert_write_and_state_update(
    spark, feed, odd_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(
        ErrorWindow, "advance", fail_once(ErrorWindow.advance, on_call=2)
    )
    feed.deliver(0, 1, 2)
    with pytest.raises(StreamingQueryException):
        start(
            feed.records, job(spark, feed.output).process, feed.progress
        ).awaitTermination()
    monitor = job(spark, feed.output)
    start(feed.records, monitor.process, feed.progress).awaitTermination()
    assert_matches_sql(monitor.read(), sql, odd_dir)
    if job is TrailingMonitor:
        assert row_multiset(monitor.alert_log.read()) == row_multiset(
            monitor.read().select("alert_line")
        )


def test_batch_with_only_null_timestamps_preserves_window_state(
    spark, tmp_path, capsys
):
    monitor = TrailingMonitor(spark, str(tmp_path), AlertRule(2, 120), Console())
    schema = "msg_id bigint, arrived_at timestamp, log_ts timestamp, log_level string"
    now = samples.TOPIC_START
    for batch_id, logged_at in enumerate([now, None, now]):
        records = spark.createDataFrame([(batch_id, now, logged_at, "ERROR")], schema)
        monitor.process(records, Step("writer", batch_id))
    assert capsys.readouterr().out.splitlines() == [
        "Total ERROR logs in the last 2 minutes: 1",
        "ALERT! 2 ERROR logs detected in the last 2 minutes. Timestamp: 2025-06-10 22:30:00",
        "Total ERROR logs in the last 2 minutes: 2",
    ]
    assert len(Folder(spark, str(tmp_path)).names("window")) == 1


@pytest.mark.parametrize(
    "job, sql",
    [
        (PaymentWatch, "stream_unrecovered_payments"),
        (ErrorBursts, "stream_error_bursts"),
        (SilenceWatch, "stream_producer_silences"),
    ],
)
def test_timeout_jobs_are_independent_of_batching(spark, cut_feed, odd_dir, job, sql):
    cut_feed.run(lambda *args: job(spark, cut_feed.output).process(*args))
    processor = job(spark, cut_feed.output)
    assert_matches_sql(processor.read(), sql, odd_dir)
    if job is PaymentWatch:
        assert (
            Counter()
            < row_multiset(processor.read(include_waiting=False))
            < row_multiset(processor.read())
        )


@pytest.mark.parametrize(
    "job, sql",
    [
        (TrailingMonitor, "trailing_alert_monitor"),
        (ProducerMonitor, "stream_producer_alerts"),
        (TransitionMonitor, "stream_alert_transitions"),
        (NewTemplates, "stream_new_templates"),
    ],
)
@pytest.mark.parametrize("order", ["topic_partition", None])
def test_ordered_jobs_handle_out_of_order_input_with_reorder_buffer(
    spark, tmp_path, odd_dir, order, job, sql
):
    feed = TopicFeeder(spark, tmp_path, odd_dir, order=order)
    processor = job(spark, feed.output)
    if job is NewTemplates:
        processor.learn(read_table(spark, odd_dir, "all_logs"))
    feed.run(lambda *args: ReorderBuffer(spark, feed.output, processor).process(*args))
    ReorderBuffer(spark, feed.output, processor).flush()
    assert_matches_sql(processor.read(), sql, odd_dir)


def test_reorder_buffer_waits_for_slowest_partition_and_stores_late_records(
    spark, tmp_path
):
    emitted_batches = []
    job = SimpleNamespace(
        columns="log_level string",
        process=lambda records, _: emitted_batches.append(
            sorted(row.msg_id for row in records.collect())
        ),
    )
    buffer = ReorderBuffer(spark, str(tmp_path), job, grace_seconds=100, partitions=2)
    # Each message arrives `id` seconds after the epoch, on partition `id % 2`.
    for batch_id, ids in enumerate([[2, 8, 20], [5, 11], [13], [3, 200]]):
        messages = spark.range(1).select(F.explode(F.lit(ids)).alias("id"))
        columns = (
            "bigint(id) msg_id",
            "id % 2L topic_partition",
            "timestamp_seconds(id) arrived_at",
        )
        buffer.process(
            messages.selectExpr(*columns, "binary('x') payload"), Step("a", batch_id)
        )
    buffer.flush()
    assert emitted_batches == [[2, 5, 8], [11], [13, 20], [200]]
    assert row_multiset(buffer.late.read().select("msg_id", "payload")) == {
        (3, b"x"): 1
    }


def test_read_order_lateness_is_independent_of_batching(spark, tmp_path, odd_dir):
    feed = TopicFeeder(spark, tmp_path, odd_dir, "log_reads", order="read_at")
    monitor = TrailingMonitor(spark, feed.output)
    buffer = ReadOrderBuffer(spark, feed.output, monitor)
    feed.run(buffer.process, parse_messages(feed.messages))
    assert not monitor.read().isEmpty()
    buffer.flush()
    expected_rows = expected("lagging_partition_alerts", odd_dir).select(
        ["msg_id", "error_count"]
    )
    late_df = buffer.late.read().selectExpr("msg_id", "NULL")
    assert row_multiset(
        monitor.read()["msg_id", "error_count"].union(late_df)
    ) == Counter(to_tuples(expected_rows))


def test_spark_job_count_is_bounded_for_small_inputs(spark, tmp_path, odd_dir):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set(ROWS_PER_SALT_SETTING, "100000")
    monitor = TrailingMonitor(session, str(tmp_path))
    records = read_records(session, odd_dir)
    monitor.process(records.where("batch_id < 994"), Step("a", 0))
    sc.setJobGroup("micro-batch", "")
    monitor.process(records.where("batch_id >= 994"), Step("a", 1))
    sc.setJobGroup("cooldown", "")
    assert_matches_sql(
        jobs.alerts_with_cooldown(session, odd_dir), "alerts_with_cooldown", odd_dir
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_matches_sql(monitor.read(), "trailing_alert_monitor", odd_dir)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("micro-batch")) <= 10
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("cooldown")) <= 40


@pytest.mark.parametrize(
    "job, sql",
    [(HourlySummary, "stream_hourly_upsert"), (NewTemplates, "stream_new_templates")],
)
def test_jobs_bootstrapped_from_history_resume_after_restart(
    spark, feed, odd_dir, job, sql
):
    def start_query():
        processor = job(spark, feed.output)
        processor.learn(read_table(spark, odd_dir, "all_logs"))
        return start(feed.records, processor.process, feed.progress)

    feed.run_with_a_stop(start_query)
    assert_matches_sql(job(spark, feed.output).read(), sql, odd_dir)


def test_window_counts_quarantine_late_and_null_timestamp_records(spark, feed, odd_dir):
    window_counts = WindowCounts(spark, feed.output)
    feed.run(window_counts.process)
    assert_matches_sql(window_counts.read(), "stream_window_counts", odd_dir)
    assert row_multiset(window_counts.set_aside.read().select("msg_id", "message")) == {
        (record["msg_id"], record["message"]): 1
        for record in expected("topic_records", odd_dir).to_pylist()
        if not record["log_ts"]
        or (record["arrived_at"] - record["log_ts"]).total_seconds() > 300
    }


def test_deduplicates_out_of_order_redeliveries(spark, tmp_path, odd_dir):
    feed = TopicFeeder(spark, tmp_path, odd_dir, "log_redelivery", order=None)
    deduplicator = FirstDeliveries(spark, feed.output)
    feed.run(deduplicator.process)
    assert_matches_sql(deduplicator.read(), "stream_drop_redeliveries", odd_dir)


def test_pattern_bursts(spark, cut_feed, odd_dir):
    rules = PatternRules(read_table(spark, odd_dir, "pattern_rules"), per_pass=5)
    alerts = BurstAlerts(spark, cut_feed.output, rules)
    cut_feed.run(alerts.process)
    assert_matches_sql(alerts.read(), "stream_pattern_bursts", odd_dir)


def test_burst_alerts_count_late_matches_with_thousands_of_rules(spark, tmp_path):
    rule_ids_df = spark.range(2_001).selectExpr(
        "format_string('<%04d>', id) AS rule_id"
    )
    rules = PatternRules(rule_ids_df.withColumn("rule_pattern", F.col("rule_id")))
    alerts = BurstAlerts(spark, str(tmp_path), rules, AlertRule(2, 60))
    for batch_id, days in enumerate([[0, 9], [0]]):
        records = spark.range(1).select(F.explode(F.lit(days)).alias("day"))
        columns = "timestamp_seconds(86400 * day) AS arrived_at", "'<2000>' AS message"
        alerts.process(records.selectExpr(*columns), Step("a", batch_id))
    assert row_multiset(alerts.read().drop("window_end")) == {("<2000>", 2): 1}


def test_pattern_alerts(spark, feed, rules, odd_dir):
    alerts = PatternAlerts(spark, feed.output, rules)
    feed.run(alerts.process)
    assert_matches_sql(
        alerts.read().drop("arrived_at"), "pattern_alert_monitor", odd_dir
    )


def test_streams_continue_after_table_compaction(spark, odd_dir):
    compaction_times = [
        samples.TOPIC_START + timedelta(hours=hours) for hours in (3.5, 4.5)
    ]
    retained_df = jobs.compact_alert_tables(
        spark, odd_dir, compaction_times, retention=timedelta(hours=3)
    )
    alert_tables = [
        expected(name, odd_dir) for name in ("trailing_alert_monitor", "topic_matches")
    ]
    expected_rows = Counter(
        (row["msg_id"], row.get("rule_id"), row["arrived_at"], row.get("error_count"))
        for table in alert_tables
        for row in table.to_pylist()
        if row["arrived_at"] >= compaction_times[-1] - timedelta(hours=3)
    )
    assert row_multiset(retained_df.drop("alert_table")) == expected_rows and 0 < len(
        expected_rows
    ) < sum(map(len, alert_tables))


def test_error_feed(spark, feed, odd_dir):
    errors = filter_error_records(feed.messages)
    feed.run_with_a_stop(lambda: start_parquet_sink(errors, feed.output, feed.progress))
    assert_matches_sql(spark.read.parquet(feed.output), "error_log_feed", odd_dir)


def test_live_monitor_uses_processing_time(spark, tmp_path):
    topic = tmp_path / "topic"
    now = datetime.now(timezone.utc)
    topic.mkdir()
    monitor = LiveMonitor(spark, str(tmp_path / "output"), AlertRule(3, 3_600))
    records = to_records(read_topic(spark, str(topic)))
    query = monitor.start(records, str(tmp_path / "progress"), trigger_seconds=0.1)
    ages_in_hours = [[2, 2, 2], [0, 0], [0]]
    for batch_id, ages in enumerate(ages_in_hours):
        timestamps = [now - timedelta(hours=age) for age in ages]
        payloads = enumerate(
            samples.payload("ERROR", None, None, ts) for ts in timestamps
        )
        rows = [
            (batch_id * 10 + n, 0, 0, samples.TOPIC_START, 7, 1, payload)
            for n, payload in payloads
        ]
        pq.write_table(samples.to_arrow("log_topic", rows), topic / ".draft")
        (topic / ".draft").rename(topic / f"{batch_id}.parquet")
        query.processAllAvailable()
    query.stop()
    batch_alert, trailing_alert = monitor.read().orderBy("kind").collect()
    assert tuple(batch_alert) == ("batch", 0, None, 3, "ALERT! 3 ERROR logs detected!")
    assert tuple(trailing_alert)[:4] == ("trailing", None, 20, 3)
    raised_at = datetime.fromisoformat(
        f"{trailing_alert.alert_line.split('Timestamp: ')[1]}Z"
    )
    assert now <= raised_at <= datetime.now(timezone.utc)


def test_live_monitor_stops_alerting_after_window_expires(spark, tmp_path):
    topic = tmp_path / "topic"
    window = timedelta(seconds=10)
    topic.mkdir()
    monitor = LiveMonitor(spark, str(tmp_path / "output"), AlertRule(2, window.seconds))
    records = to_records(read_topic(spark, str(topic)))
    query = monitor.start(records, str(tmp_path / "progress"), trigger_seconds=0.1)

    def publish_errors(*msg_ids: int) -> datetime:
        now = datetime.now(timezone.utc)
        rows = [
            (n, 0, 0, now, 0, 1, samples.payload("ERROR", None, None, now))
            for n in msg_ids
        ]
        pq.write_table(samples.to_arrow("log_topic", rows), topic / ".draft")
        (topic / ".draft").rename(topic / f"{msg_ids[0]}.parquet")
        query.processAllAvailable()
        return now

    query.processAllAvailable()
    expires_at = publish_errors(1, 2) + window
    sleep(max((expires_at - datetime.now(timezone.utc)).total_seconds(), 0) + 0.2)
    publish_errors(3)
    query.stop()
    assert row_multiset(monitor.trailing.read().select("msg_id", "error_count")) == {
        (2, 2): 1
    }


def test_silence_monitor_reports_ongoing_inactivity(spark, tmp_path):
    monitor = SilenceWatch(spark, str(tmp_path), longer_than_seconds=60)
    snapshots = []
    for batch_id, (producer_id, second) in enumerate(
        [(1, 0), (None, 60), (None, 61), (1, 70)]
    ):
        columns = (
            f"{producer_id or 'NULL'} + 0L AS producer_id",
            f"timestamp_seconds({second})",
        )
        batch_df = spark.range(1).selectExpr(*columns).toDF("producer_id", "arrived_at")
        monitor.process(batch_df, Step("writer", batch_id))
        snapshots.append(
            list(
                row_multiset(
                    monitor.read().selectExpr("silence_us / 1e6", "isnull(resumed_at)")
                )
            )
        )
    assert snapshots == [[], [], [(61, True)], [(70, False)]]


def test_incident_scores_match_reference_implementation(spark, feed, odd_dir):
    # The log-odds depend only on the 1-minute record count and the 15-minute error count.
    scores = IncidentScores(
        spark, feed.output, IncidentDetector(-2.0, [0.5, *[0.0] * 7, 0.25])
    )
    feed.run(scores.process)
    record_counts, error_counts = Counter(), Counter()
    for record in expected("topic_records", odd_dir).to_pylist():
        minute = record["arrived_at"].replace(second=0, microsecond=0)
        record_counts[minute] += 1
        error_counts[minute] += (record["log_level"] or "").upper() == "ERROR"
    assert row_multiset(scores.read().drop("score")) == Counter(record_counts.items())
    for minute, count, score in row_multiset(scores.read()):
        recent_errors = sum(
            error_counts[minute - timedelta(minutes=age)] for age in range(15)
        )
        log_odds = -2 + 0.5 * math.log1p(count) + 0.25 * math.log1p(recent_errors)
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_partition_lag_does_not_affect_alerts(spark, tmp_path, odd_dir, monkeypatch):
    messages = pq.read_table(f"{odd_dir}/log_topic.parquet")
    lag_us = pc.multiply(messages["topic_partition"], 600_000_000)
    read_at = pc.add(messages["arrived_at"].cast("int64"), lag_us)
    pq.write_table(
        messages.append_column("read_at", read_at), tmp_path / "log_topic.parquet"
    )
    feed = TopicFeeder(spark, tmp_path, str(tmp_path), order="read_at")
    monitor = TrailingMonitor(spark, feed.output)
    buffer = ReorderBuffer(spark, feed.output, monitor, grace_seconds=1_200)
    feed.run(buffer.process)
    assert 0 < buffer.waiting.read().count() < 200
    monkeypatch.setattr(ErrorWindow, "advance", fail_once(ErrorWindow.advance))
    with pytest.raises(InjectedFailure):
        buffer.flush()
    buffer.flush()
    assert buffer.waiting.read().isEmpty() and buffer.late.read().isEmpty()
    assert_matches_sql(monitor.read(), "trailing_alert_monitor", odd_dir)
    assert row_multiset(monitor.alert_log.read()) == row_multiset(
        monitor.read().select("alert_line")
    )
