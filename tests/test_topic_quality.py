"""Tests for topic quality reports, using synthetic messages and hand-computed expected rows."""

from __future__ import annotations

from datetime import timedelta

from tests import samples
from tests.support import row_multiset
from tripline.operators.records import parse_messages
from tripline.operators.trailing import AlertRule
from tripline.plans.diagnosis.incidents import find_unticketed_runs
from tripline.plans.quality.consumer import find_lag_episodes
from tripline.plans.quality.payloads import count_resends
from tripline.plans.quality.stalls import measure_stalls


def at(offset_seconds: int):
    return samples.TOPIC_START + timedelta(seconds=offset_seconds)


def error(offset_seconds: int | None) -> bytes:
    return samples.payload(
        "ERROR",
        None,
        "Ledger timeout",
        None if offset_seconds is None else at(offset_seconds),
    )


def topic(spark, *messages: tuple):
    """Build a single-producer DataFrame from (payload, arrival second[, read second]) tuples."""
    rows = [
        (msg_id, 0, msg_id, at(seconds[0]), 0, 1, payload, at(seconds[-1]))
        for msg_id, (payload, *seconds) in enumerate(messages)
    ]
    return spark.createDataFrame(samples.to_arrow("log_reads", rows))


def test_null_timestamp_duplicates_are_resends_and_expired_resends_add_no_errors(spark):
    timestamped_messages = [(error(0), arrival) for arrival in (0, 300, 301)]
    messages = topic(
        spark,
        *timestamped_messages,
        (error(None), 5),
        (error(None), 6),
        (None, 7),
        (None, 8),
    )
    assert row_multiset(count_resends(parse_messages(messages))) == {(1, 5, 3, 1, 3): 1}


def test_stall_backlog_includes_only_messages_arriving_soon_after_recovery(spark):
    backlog = [(error(10), 600), (error(500), 600), (error(20), 720)]
    messages = topic(
        spark, (error(0), 0), *backlog, (error(600), 600), (error(30), 721)
    )
    assert row_multiset(measure_stalls(messages, AlertRule())) == {
        (at(0), at(600), 3, 2): 1
    }


def test_open_ticket_covers_alerts_in_its_first_hour(spark):
    polls = [(at(second), 11) for second in (60, 120, 3_600, 3_720)]
    alerts = spark.createDataFrame(polls, "window_end timestamp, error_count bigint")
    tickets = spark.createDataFrame(
        samples.to_arrow("incidents", [(1, at(0), None, None)])
    )
    assert row_multiset(find_unticketed_runs(alerts, tickets)) == {
        (at(3_720), at(3_720), 1, 11): 1
    }


def test_adjacent_lag_intervals_merge_into_one_episode(spark):
    adjacent_reads = [(error(0), 0, 300), (error(180), 180, 481), (None, 200, 330)]
    reads = topic(spark, *adjacent_reads, (None, 362, 500), (None, 900, 1_020))
    assert row_multiset(find_lag_episodes(reads)) == {
        (0, at(120), at(481), 3, 2, 301_000_000, 1): 1,
        (0, at(482), at(500), 1, 1, 138_000_000, 0): 1,
    }
