"""Tests for parsing and formatting payloads, timestamps and alerts. Corrupt data is synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, get_physical_plan, to_tuples
from tripline.functions import messages
from tripline.functions.levels import has_exact_level, is_error
from tripline.functions.lines import window_alert_line, window_status_line
from tripline.functions.times import (
    bucket_start,
    format_wire_time,
    parse_loose_time,
    parse_wire_time,
    utc,
    utc_date,
)
from tripline.functions.wire import encode_record, may_be_error, may_be_payment
from tripline.operators.records import parse_messages
from tripline.sources.datasets import LOG_COLUMNS, read_table

NULL_RECORD = (None, None, None, None)
PAYLOADS = {
    b'{"timestamp": "2025-03-09 02:30:00", "log_level": "E", "log_type": "t", "message": " m "}': (
        "E",
        "t",
        " m ",
        utc("2025-03-09 02:30:00"),
    ),
    b' {"message": "caf\\u00e9", "other": {"log_level": "ERROR"}}\n': (
        None,
        None,
        "café",
        None,
    ),
    b"{'log_level': 'say \"hi\"'}": ('say "hi"', None, None, None),
    b'{"log_level": "INFO", "log_level": "error"}': ("error", None, None, None),
    b'{"log_level": 3, "message": {"a": [true, 2]}}': (
        "3",
        None,
        '{"a":[true,2]}',
        None,
    ),
    b'{"message": "a \xff b", "timestamp": 1749500000}': (None, None, "a � b", None),
    b'{"log_level": "", "message": null}': ("", None, None, None),
    None: NULL_RECORD,
    b"": NULL_RECORD,
    b"null": NULL_RECORD,
    b"not json": NULL_RECORD,
    b'"text"': NULL_RECORD,
    b'{"LOG_LEVEL": "ERROR"}': NULL_RECORD,
    b'[{"log_level": "ERROR"}]': NULL_RECORD,
    b'{"log_level": "ERROR", "message":': NULL_RECORD,
    b'{"log_level": "ERROR", "message": "cut': NULL_RECORD,
    b'{"log_level": "ERROR", "message": {"a": }}': NULL_RECORD,
    b'{"log_level": "ERROR", "message": "raw\t}': NULL_RECORD,
    b'{"log_level": "ERROR", "message": NaN}': NULL_RECORD,
    b'{"log_level": "ERROR"} trailing': NULL_RECORD,
    b'{"log_level": "ERROR"},null]}': NULL_RECORD,
    b'{"log_level": "ERROR"},{"message": ""}],"more":[1': NULL_RECORD,
    b'null],"items":[{"log_level": "ERROR"}': NULL_RECORD,
    b'{"log_level": "ERROR"}, {"log_level": "INFO"}': NULL_RECORD,
}


@pytest.fixture(params=["true", "false"])
def session(request, spark):
    """Return a new Spark session, parametrized with ANSI mode enabled and disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.ansi.enabled", request.param)
    return new_session


def apply(spark, column_fn, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"message {data_type}")
    return dict(to_tuples(df.select("message", column_fn(F.col("message"))).toArrow()))


def test_each_payload_parses_to_one_record(session):
    raw_df = session.createDataFrame(
        [(payload,) for payload in PAYLOADS], "payload binary"
    )
    parsed_df = parse_messages(raw_df).select("payload", *LOG_COLUMNS)
    assert row_multiset(parsed_df) == {
        (payload, *record): 1 for payload, record in PAYLOADS.items()
    }


def test_payload_prefilters_have_no_false_negatives(spark):
    payloads = [
        *PAYLOADS,
        b"{'log_level':'ERROR'}",
        b'{"log_level": "\\u0045RROR"}',
        b'{"message": "\xf0", "log_level": "ERROR"}',
        b'{"message": "\xe2\x82","log_level":"eRRor"}',
        b'{"message": "Payment failed\\u0020for order 1, reason: none"}',
        b"{'message': 'Successful payment for order 1, amount $1.00'}",
    ]
    raw_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload binary"
    )
    for prefilter, predicate, expected_count in [
        (may_be_error(any_case=False), has_exact_level("ERROR"), 3),
        (may_be_error(), is_error(), 5),
        (may_be_payment(), messages.is_paid() | messages.is_failed_payment(), 2),
    ]:
        actual = row_multiset(parse_messages(raw_df, only=prefilter).where(predicate))
        assert (
            actual == row_multiset(parse_messages(raw_df).where(predicate))
            and len(actual) == expected_count
        )
        assert not raw_df.where(~prefilter).isEmpty()


def test_filters_do_not_reparse_json(spark, given_dir):
    records = parse_messages(read_table(spark, given_dir, "log_topic"))
    filtered_df = records.where(
        "log_level = 'ERROR' AND log_ts IS NOT NULL AND msg_id > 5"
    )
    plan = get_physical_plan(filtered_df.select("message"))
    assert plan.count("from_json") == 1
    assert (
        "GreaterThan(msg_id,5)" in plan
        and "struct<msg_id:bigint,payload:binary>" in plan
    )


def test_encode_decode_round_trip(spark, odd_dir):
    logs = read_table(spark, odd_dir, "all_logs")
    encoded_df = logs.select(encode_record().alias("payload"))
    assert row_multiset(
        parse_messages(encoded_df).select(*LOG_COLUMNS)
    ) == row_multiset(logs)
    keys = {tuple(json.loads(payload)) for (payload,) in row_multiset(encoded_df)}
    assert keys == {("timestamp", "log_level", "log_type", "message")}


def test_strict_and_lenient_timestamp_parsing(session):
    canonical = [
        f"{day} 23:59:59"
        for day in ("2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31")
    ]
    variants = {
        "2025-5-2 1:2:3": "2025-05-02 01:02:03",
        "2025-05-02T01:02:03": "2025-05-02 01:02:03",
        "1969-12-31 23:59:59.9999999999999Z": "1969-12-31 23:59:59",
        "2025-05-02 01:02:03-18:00": "2025-05-02 19:02:03",
    }
    invalid = [
        *(
            f"2025-02-{suffix}"
            for suffix in ("29 00:00:00", "01 24:00:00", "01 00:00:60", "01")
        ),
        *(
            f"2025-02-01 00:00:00{suffix}"
            for suffix in ("\n", " ", ".", "+18:01", "+01:60", "+0100")
        ),
        "2025-02-01 00:00:00z",
        "2025-02-01 00:00",
        "0000-01-01 00:00:00",
        "２025-02-01 00:00:00",
        "",
        None,
    ]
    inputs = [*canonical, *variants, *invalid]
    expected_strict = {text: utc(text) for text in canonical}
    expected_variants = {text: utc(normalized) for text, normalized in variants.items()}
    assert (
        apply(session, parse_wire_time, inputs)
        == dict.fromkeys(inputs) | expected_strict
    )
    assert (
        apply(session, parse_loose_time, inputs)
        == dict.fromkeys(inputs) | expected_strict | expected_variants
    )


def test_timestamps_are_floored_in_utc(spark):
    timestamps = [
        utc("1969-12-31 23:59:59.5"),
        utc("2025-11-02 04:00:00"),
        utc("2025-03-09 02:30:00.9"),
    ]
    assert apply(spark, format_wire_time, timestamps, "timestamp") == {
        ts: ts.strftime("%Y-%m-%d %H:%M:%S") for ts in timestamps
    }
    assert apply(spark, utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
    assert apply(
        spark, lambda ts: bucket_start(ts, 3_600), timestamps, "timestamp"
    ) == {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}


def test_lines_use_whole_minutes_and_omit_zero_fractional_seconds(spark):
    rows = [(12, utc("2025-05-25 12:00:00")), (13, utc("2025-05-25 12:00:00.0005"))]
    counts_df = spark.createDataFrame(rows, "error_count bigint, now timestamp")
    lines = counts_df.select(window_alert_line(119, "now"), window_status_line(300))
    assert to_tuples(lines.toArrow()) == [
        (
            "ALERT! 12 ERROR logs detected in the last 1 minutes. Timestamp: 2025-05-25 12:00:00",
            "Total ERROR logs in the last 5 minutes: 12",
        ),
        (
            "ALERT! 13 ERROR logs detected in the last 1 minutes. "
            "Timestamp: 2025-05-25 12:00:00.000500",
            "Total ERROR logs in the last 5 minutes: 13",
        ),
    ]


@pytest.mark.parametrize("words", [[], ["a|b"], ["two words"], ["é"], [""]])
def test_has_any_word_rejects_invalid_search_terms(words):
    with pytest.raises(ValueError):
        messages.has_any_word(words)
