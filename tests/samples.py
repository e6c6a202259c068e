"""Small synthetic test datasets, including deliberately malformed payloads."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tripline.functions.times import EPOCH, utc
from tripline.sources.datasets import SCHEMAS

TOPIC_START = utc("2025-06-10 22:30")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_LEVELS = ["INFO"] * 5 + [
    "WARNING",
    "warning",
    "error",
    "ERROR ",
    " Error",
    "FATAL",
    "",
    None,
]
_LOG_TYPES = ["server_error"] * 3 + [
    "payment",
    "Payment",
    "user_activity",
    "payment ",
    "",
    None,
]
_LOG_MESSAGES = [
    "Ledger timeout",
    "Ledger timeout",
    "gateway said 503",
    "GATEWAY_refused basket",
    "ledgers timeout",
    "Disk 7 is 93% full",
    "Disk ３ is full 🖨",
    "Disk ￮ is full",
    'Crash in "job" 12\n  at ledger.run(1)\r\n  at refused\\x',
    "User 5 viewed product 6\n",
    "User 1234567890123456789 viewed product 6",
    "Successful payment for order 3, amount $-1.00",
    "Payment failed for order 3, reason: ",
    "",
    None,
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b'[{"log_level": "ERROR"}]',
    b'{"log_level": "ERROR", "message": "cut',
    b'{"log_level": "ERROR"} and more',
    b"{'log_level': 'ERROR', 'extra': null}",
    b'{"log_level": "INFO", "log_level": "ERROR", "timestamp": "2025-6-10 1:2:3"}',
    b'{"log_level": 40, "message": {"a": [1, 2]}, "timestamp": "2025-06-10 23:00:00"}',
    b'{"message": "bad \xff byte", "timestamp": "2025-02-30 00:00:00"}',
]
_ARCHIVE_TIMES = [
    "2025-6-8T1:2:3.75-05:30",
    "2025-06-08 01:02:03Z",
    "2025-06-08 01:02:03+18:00",
    "2025-06-08 01:02:03+18:01",
    "2025-06-08 24:00:00",
    "2025-06-08 23:59:60",
    " 2025-06-08 01:02:03",
    "2025-06-08",
    "",
    None,
]


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named input table."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_wire_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.strftime("%Y-%m-%d %H:%M:%S")


def payload(
    level: str | None,
    log_type: str | None,
    message: str | None,
    timestamp: datetime | None,
) -> bytes:
    record = {
        "timestamp": to_wire_timestamp(timestamp),
        "log_level": level,
        "log_type": log_type,
        "message": message,
    }
    return json.dumps(record).encode()


def _skewed_key(rng: Random, num_keys: int) -> int:
    """Return a random key from 1 to `num_keys`, with over a third of draws going to key 1."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, num_keys)


def _random_log_record(rng: Random, timestamp: datetime) -> tuple:
    action = rng.choice(["viewed", "added to cart", "purchased"])
    reason = rng.choice(["no funds", "No funds", "bank said, reason: later\nor never"])
    message = rng.choice(
        [
            f"User {_skewed_key(rng, 12):03d} {action} product {_skewed_key(rng, 70)}",
            f"Successful payment for order {_skewed_key(rng, 60)}, amount ${rng.randint(1, 99)}.05",
            f"Payment failed for order {_skewed_key(rng, 60)}, reason: {reason}",
            rng.choice(_LOG_MESSAGES),
            f"Step {rng.choice('abcdefghijklmnopqrstuvwxyz') * (timestamp.day // 5)} broke",
        ]
    )
    is_error_burst = timestamp.minute < 15
    level = (
        "ERROR"
        if rng.random() < (0.7 if is_error_burst else 0.05)
        else rng.choice(_LEVELS)
    )
    lag = rng.choice([0] * 24 + [30, 270, 300, 330, 86_400, -60, -900, None])
    logged_at = (
        None
        if lag is None
        else timestamp.replace(microsecond=0) - timedelta(seconds=lag)
    )
    return level, rng.choice(_LOG_TYPES), message, logged_at


def _random_timestamps(rng: Random, start: datetime, count: int) -> list[datetime]:
    """Return sorted random timestamps, about a third of them identical.

    Most are aligned to 30-second intervals to exercise exact boundary conditions.
    """
    ticks = [tick for tick in range(620) if tick % 97 > 10 and not 300 < tick < 421]
    micros = [0] * 6 + [1, -1, 250_000]
    return sorted(
        (
            start
            + timedelta(seconds=30 * rng.choice(ticks), microseconds=rng.choice(micros))
            if rng.random() > 1 / 3
            else start + timedelta(minutes=95)
        )
        for _ in range(count)
    )


def edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, with log records in random order."""
    rng = Random(seed)
    messages, offsets = [], [2**20 - 200, 0, 2**40]
    msg_ids = rng.sample(range(-99, 9_999), 2_400)
    for msg_id, timestamp in zip(msg_ids, _random_timestamps(rng, TOPIC_START, 2_400)):
        partition = _skewed_key(rng, 3) - 1
        offsets[partition] += rng.choice([1] * 200 + [2, 2**20, 2**22])
        is_malformed = rng.random() < 0.05
        body = (
            rng.choice(_MALFORMED_PAYLOADS)
            if is_malformed
            else payload(*_random_log_record(rng, timestamp))
        )
        producer = None if rng.random() < 0.05 else _skewed_key(rng, 9)
        batch_id = (timestamp - TOPIC_START) // timedelta(minutes=4) + 970
        messages.append(
            (msg_id, partition, offsets[partition], timestamp, batch_id, producer, body)
        )
    rng.shuffle(messages)

    starts = [
        utc(f"2025-06-{start}:00") for start in ("06 23", "07 23", "08 05", "08 22")
    ]
    logs = [
        _random_log_record(rng, timestamp)
        for start in starts
        for timestamp in _random_timestamps(rng, start, 600)
    ]
    logs += logs[:50] + [(None,) * 4, ("ERROR", None, "x" * 70_000, EPOCH)] * 2
    rng.shuffle(logs)

    lines = [
        (to_wire_timestamp(log[3]), *log[:3]) for log in rng.choices(logs[:150], k=300)
    ]
    lines += [
        (raw_timestamp, "INFO", None, "archived") for raw_timestamp in _ARCHIVE_TIMES
    ]
    archive = [
        (f"export-{line_number % 3}", line_number, *line)
        for line_number, line in enumerate(lines, 1)
    ]

    event_types = [
        "view",
        "cart",
        "purchase",
        "payment_ok",
        "payment_failed",
        "heartbeat",
        "VIEW",
        None,
    ]
    events = [
        (
            event_id,
            timestamp,
            rng.choice(
                [*event_types, "server_warning", "server_error", "server_error"]
            ),
            *(rng.choice([1, 22, 333, None]) for _ in range(3)),
            rng.choice([Decimal("0.50"), Decimal("1234567890.10"), None]),
            rng.choice(_LOG_MESSAGES),
        )
        for event_id, timestamp in zip(
            rng.sample(range(9_999), 900),
            _random_timestamps(rng, TOPIC_START + timedelta(days=1), 900),
        )
    ]

    def make_incident(
        incident_id: int, start_seconds: float, end_seconds: float | None
    ) -> tuple:
        opened_at = TOPIC_START + timedelta(seconds=start_seconds)
        return (
            incident_id,
            opened_at,
            end_seconds and TOPIC_START + timedelta(seconds=end_seconds),
            None,
        )

    spans = [(1_800, 2_700), (1_799.5, 2_040), (3_000, 3_060), (-200_000, 6_000)]
    spans += [(9, 9), (60, 30), (5, None), (17_000, 2e11)]
    patterns = [
        "timeout",
        "timeout",
        "^Disk [0-9]",
        "(?i)gateway",
        r"\n  at ",
        "ledgers?|503",
    ]
    patterns += ["nothing", "(", None]

    def add_read_timestamp(message: tuple) -> tuple:
        """Append the time at which the consumer read the message.

        Polls are 30 s apart. Partitions lag by 0, 120 and 240 s, and a few reads stall.
        """
        consumer_lag = timedelta(
            seconds=120 * message[1] + 450 * (message[0] % 41 == 0)
        )
        return *message, message[3] + consumer_lag + (
            TOPIC_START - message[3]
        ) % timedelta(seconds=30)

    return {
        "log_reads": [add_read_timestamp(message) for message in messages[:2_200]],
        "log_topic": messages[:2_200],
        "log_redelivery": rng.choices(messages[2_000:], k=400) + [messages[-1]] * 200,
        "all_logs": logs,
        "log_archive": archive + archive[-40:],
        "app_events": events,
        "incidents": [
            make_incident(incident_id, *span) for incident_id, span in enumerate(spans)
        ],
        "pattern_rules": [
            (f"rule {index}", pattern) for index, pattern in enumerate(patterns)
        ],
        "threshold_rules": [
            ("errors", "error", None, 300, 10),
            ("payments", "ERROR", "payment", 30, 2),
            ("blank", "", "", 86_400, 1),
            ("no level", None, None, 300, 1),
            ("no window", "ERROR", None, None, 1),
            ("off", "ERROR", None, 300, 0),
        ],
    }
