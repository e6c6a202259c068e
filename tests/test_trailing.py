"""Tests for trailing error counts and alert rules against row-by-row reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, to_tuples
from tripline.functions.times import EPOCH, utc
from tripline.operators.series import sliding_window_sums
from tripline.operators.trailing import AlertRule, count_trailing_errors
from tripline.plans.alerting.cooldown import apply_cooldown

RECORDS_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, log_ts timestamp, log_level string"
)
EDGE_CASES = [
    ("12:00:00", "12:00:00", "ERROR", 1, "counts itself"),
    ("12:00:10", "12:00:10", "error", 2, "case is folded"),
    (
        "12:00:20",
        "12:00:20",
        "INFO",
        2,
        "cannot see the next record of the same instant",
    ),
    ("12:00:20", "12:00:20", "ERROR", 3, "sees itself"),
    ("12:01:00", "12:01:00", "ERROR ", 3, "padding is not trimmed"),
    ("12:05:00", "12:05:00", None, 3, "the lower bound is inclusive"),
    ("12:05:00.000001", "12:05:00", "INFO", 2, "the first error has just expired"),
    ("12:05:02", "11:59:00", "ERROR", 2, "too late to count"),
    ("12:05:03", "12:00:03", "ERROR", 3, "late, but just inside the window"),
    ("12:20:00", "12:30:00", "ERROR", 1, "an error dated ahead counts at once"),
    ("12:35:00", "12:35:00", "INFO", 1, "and until its own time plus the window"),
    ("12:35:01", "12:35:01", "INFO", 0, "the window is empty"),
]


def at(seconds: float):
    return EPOCH + timedelta(seconds=seconds)


def error_counts_by_id(records, window_seconds) -> dict:
    counts_df = count_trailing_errors(records, window_seconds)
    return dict(to_tuples(counts_df.select("msg_id", "error_count").toArrow()))


def test_trailing_window_edge_cases(spark):
    rows = [
        (msg_id, utc(f"2025-05-25 {arrived_at}"), utc(f"2025-05-25 {logged_at}"), level)
        for msg_id, (arrived_at, logged_at, level, _, _) in enumerate(EDGE_CASES)
    ]
    null_ts_row = (99, utc("2025-05-25 12:00:00"), None, "ERROR")
    counts = error_counts_by_id(
        spark.createDataFrame([null_ts_row, *reversed(rows)], RECORDS_SCHEMA), 300
    )
    assert {EDGE_CASES[msg_id][4]: count for msg_id, count in counts.items()} == {
        case: count for *_, count, case in EDGE_CASES
    }


@pytest.mark.parametrize("window", [1, 17, 5_000])
def test_trailing_counts_match_reference_implementation(spark, window):
    rng = Random(window)
    rows = []
    for msg_id in rng.sample(range(10_000), 600):
        second = rng.choice([0, rng.randint(-100, 100)])
        logged_at = at(
            second + rng.choice([0, 0, -window, -window - 1, rng.randint(-30, 30)])
        )
        arrived_at = at(second + rng.choice([0, 0.5]))
        rows.append((msg_id, arrived_at, logged_at, rng.choice(["ERROR", "INFO"])))
    error_timestamps, expected_counts = [], {}
    for msg_id, now, logged_at, level in sorted(rows, key=lambda row: (row[1], row[0])):
        error_timestamps += [logged_at] * (level == "ERROR")
        expected_counts[msg_id] = sum(
            (now - ts).total_seconds() <= window for ts in error_timestamps
        )
    assert (
        error_counts_by_id(spark.createDataFrame(rows, RECORDS_SCHEMA), window)
        == expected_counts
    )


@pytest.mark.parametrize("alerts, span", [(1, 1), (50, 4), (150, 3_000), (4_000, 900)])
def test_cooldown_matches_reference_implementation(spark, alerts, span):
    rng = Random(alerts)
    rows = [
        (id, at(rng.randint(-span * 4, span * 4) / 8), id % 7) for id in range(alerts)
    ]
    expected_alerts = []
    for msg_id, now, count in sorted(rows, key=lambda row: (row[1], row[0])):
        if expected_alerts and now - expected_alerts[-1][1] < timedelta(seconds=10):
            expected_alerts[-1][3] += 1
        else:
            expected_alerts.append([msg_id, now, count, 0])
    df = spark.createDataFrame(
        rows, "msg_id bigint, arrived_at timestamp, error_count bigint"
    )
    assert row_multiset(apply_cooldown(df, 10)) == Counter(map(tuple, expected_alerts))


@pytest.mark.parametrize("window, poll", [(300, 60), (90, 60), (20, 60), (7, 7)])
def test_sliding_window_sums_respect_window_bounds(spark, window, poll):
    rng = Random(window)
    seconds = [rng.randint(-1_200, 1_200) / 2 for _ in range(300)]
    expected_counts = Counter(
        at(window_end)
        for window_end in range(-200 * poll, 200 * poll, poll)
        for second in seconds
        if window_end - window <= second < window_end
    )
    df = spark.createDataFrame(
        [(at(s),) for s in seconds] + [(None,)], "time timestamp"
    )
    assert row_multiset(
        sliding_window_sums(df, "time", {"n": F.lit(1)}, window, poll)
    ) == Counter(expected_counts.items())


@pytest.mark.parametrize("threshold, window", [(-1, 300), (10, 0)])
def test_alert_rule_rejects_invalid_parameters(threshold, window):
    with pytest.raises(ValueError):
        AlertRule(threshold, window)
