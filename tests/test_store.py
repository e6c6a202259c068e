"""Tests that store maintenance is idempotent and can resume after an interruption."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import InjectedFailure, assert_matches_sql, row_multiset, fail_once
from tripline import jobs
from tripline.functions.times import utc
from tripline.operators.copies import repeat_rows
from tripline.operators.trailing import AlertRule
from tripline.plans.alerting.stored import log_polled_alerts
from tripline.plans.quality.payloads import Quarantine, RejectedMessageError
from tripline.plans.store.archive import backfill, rejected_lines_table
from tripline.plans.store.layout import WireExport
from tripline.plans.store.repeats import KeyedStore
from tripline.plans.store.retention import ExpiryHistory, expire, expire_and_summarize
from tripline.sources.alert_log import AlertLog
from tripline.sources.datasets import read_table
from tripline.sources.filesystem import Folder


@pytest.fixture
def logs(spark, odd_dir):
    return read_table(spark, odd_dir, "all_logs")


def test_compaction_manifest_describes_each_day(spark, data_dir):
    manifest = jobs.compact_store_by_day(spark, data_dir)
    assert_matches_sql(
        manifest.where("file_count > 0").drop("file_count"), "stored_days", data_dir
    )


def test_export_overwrites_previous_export(spark, logs, tmp_path):
    for df in (logs.limit(5), logs):
        export = WireExport(spark, str(tmp_path))
        export.replace_with(df)
    (folder,) = (tmp_path / name for name in export.folders())
    lines = b"".join(
        file.read_bytes() for file in Path(folder).glob("*.json")
    ).splitlines()
    assert len(lines) == logs.count() == export.read().count()
    keys = {tuple(json.loads(line)) for line in lines}
    assert keys == {("timestamp", "log_level", "log_type", "message")}


def test_repeat_rows_emits_all_copies_across_chunks(spark):
    df = spark.range(12).selectExpr("id", "id AS times")
    assert row_multiset(repeat_rows(df, "times", chunk=3)) == {
        (id,): id for id in range(1, 12)
    }


def test_interrupted_merge_can_be_retried_idempotently(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = KeyedStore(spark, str(tmp_path))
    redeliveries = read_table(spark, odd_dir, "log_redelivery")
    store.load(read_table(spark, odd_dir, "log_topic"))
    monkeypatch.setattr(Folder, "rename", fail_once(Folder.rename))
    with pytest.raises(InjectedFailure):
        store.merge_redeliveries(redeliveries)
    for _ in range(2):
        store.merge_redeliveries(redeliveries)
        assert_matches_sql(store.records(), "merge_redelivered_messages", odd_dir)


def test_quarantine_preserves_all_messages_and_raw_payloads(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "log_topic")
    quarantine = Quarantine(spark, str(tmp_path))
    with pytest.raises(RejectedMessageError):
        quarantine.screen(messages, strict=True)
    quarantine.screen(messages)
    valid_df = quarantine.clean()
    rejected_df = quarantine.rejected()
    all_ids_df = valid_df.select("msg_id").union(rejected_df.select("msg_id"))
    assert row_multiset(all_ids_df) == row_multiset(messages.select("msg_id"))
    assert row_multiset(rejected_df.select("msg_id", "payload")) < row_multiset(
        messages.select("msg_id", "payload")
    )
    quarantine.screen(messages.join(valid_df, "msg_id", "semi"), strict=True)


def test_consecutive_polls_log_each_alert_once(spark, logs, odd_dir, tmp_path):
    alert_log = AlertLog(spark, str(tmp_path))
    first_poll_df, repeated_poll_df, final_poll_df = (
        log_polled_alerts(logs, alert_log, AlertRule(), until=utc(until))
        for until in ("2025-06-08 00:37:00", "2025-06-08 00:37:00", "2030-01-01")
    )
    alerts = first_poll_df.union(repeated_poll_df).union(final_poll_df)
    assert_matches_sql(alerts, "polled_error_alerts", odd_dir)
    assert row_multiset(alert_log.read()) == {
        (
            f"ALERT! {count} ERROR logs detected in the last 5 minutes. Timestamp: {window_end:%F %T}",
        ): 1
        for window_end, count in row_multiset(alerts)
    }
