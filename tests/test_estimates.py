"""Tests that approximate aggregates and samples stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, expected
from tripline import jobs
from tripline.operators.records import read_records
from tripline.plans.shop.shoppers import ReachSketches
from tripline.plans.store.retention import downsample_records
from tripline.sources.datasets import LOG_COLUMNS


def test_approx_active_users_within_error_bounds(spark, data_dir):
    events_by_period = defaultdict(list)
    for row in expected("extract_message_fields", data_dir).to_pylist():
        if row["log_ts"] and row["user_id"] is not None:
            for period in (row["log_ts"].date().isoformat(), "all"):
                events_by_period[period].append((row["user_id"], row["product_id"]))
    estimates = jobs.approx_active_users(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(events_by_period)
    for period, event_count, *distinct_counts in estimates:
        assert event_count == len(events_by_period[period])
        assert distinct_counts == pytest.approx(
            [len(set(ids)) for ids in zip(*events_by_period[period])], 0.05, 2
        )


def test_sketches_merge_within_error_bounds_at_high_cardinality(spark, tmp_path):
    sketches = ReachSketches(spark, str(tmp_path))
    for start_id in (0, 50_000):
        message = F.format_string("User %d viewed product %d", "id", F.col("id") % 9)
        log_ts = F.timestamp_seconds(F.col("id") % 2 * 86_400)
        logs = (
            spark.range(start_id, start_id + 100_000)
            .select(message, log_ts)
            .toDF("message", "log_ts")
        )
        sketches.add(logs)
    overall = sketches.estimates().where("period = 'all'").first()
    assert tuple(overall)[1:] == (200_000, pytest.approx(150_000, 0.03), 9)


def test_approx_lag_percentiles_within_rank_error(spark, data_dir):
    lags_by_hour = defaultdict(list)
    for record in expected("topic_records", data_dir).to_pylist():
        if record["log_ts"]:
            hour = record["arrived_at"].replace(minute=0, second=0, microsecond=0)
            lag = record["arrived_at"] - record["log_ts"]
            lags_by_hour[hour].append(lag // timedelta(microseconds=1))
    estimates = list(
        row_multiset(jobs.approx_lag_percentiles(spark, data_dir)).elements()
    )
    assert sorted(row[:2] for row in estimates) == sorted(
        (h, len(lags_by_hour[h])) for h in lags_by_hour
    )
    for hour, count, *percentiles in estimates:
        lags = sorted(lags_by_hour[hour])
        assert percentiles == sorted(percentiles) and set(percentiles) <= set(lags)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert bisect_right(lags, value) >= (quantile - 0.005) * count
            assert bisect_left(lags, value) <= (quantile + 0.005) * count


def test_downsampling_is_deterministic_and_samples_only_info_logs(spark, data_dir):
    retained_rows = row_multiset(jobs.thin_routine_logs(spark, data_dir))
    assert retained_rows == row_multiset(
        downsample_records(read_records(spark, data_dir).repartition(5))
    )
    info_counts, sampled_counts = Counter(), Counter()
    for record in expected("topic_records", data_dir).to_pylist():
        row = tuple(record[name] for name in ("msg_id", *LOG_COLUMNS))
        if (record["log_level"] or "").upper() == "INFO":
            hour = record["arrived_at"].replace(minute=0, second=0, microsecond=0)
            groups = [record["log_type"], hour]
            info_counts.update(groups)
            sampled_counts.update(groups * retained_rows.pop((*row, 10), 0))
        else:
            assert retained_rows.pop((*row, 1)) == 1
    assert not retained_rows
    assert all(
        abs(sampled_counts[group] - n / 10) <= 1.5 * sqrt(n) + 3
        for group, n in info_counts.items()
    )
