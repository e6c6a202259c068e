"""Trailing window counts, evaluated as each record arrives.

The window advances by arrival time, while records expire by event time. An error therefore counts
from its arrival until `log_ts` plus the window length: never if it arrives too late, and for longer
than the window if it is future-dated. A window frame cannot express this, so it is computed as a
running sum of deltas: +1 when an error arrives and -1 just after it expires.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.times import add_seconds
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.sources.scratch import materialize, materialize_with_count

ERROR_COUNT = {"error_count": "expires_at"}


@dataclass(frozen=True)
class AlertRule:
    """The error count threshold and trailing window length that trigger an alert."""

    threshold: int = 10
    window_seconds: int = 300

    def __post_init__(self):
        if self.threshold < 0 or self.window_seconds <= 0:
            raise ValueError(
                f"{self} needs a positive window and a threshold of 0 or more"
            )

    def reached(self) -> Column:
        """Return whether a row's `error_count` is at or above the threshold."""
        return F.col("error_count") >= self.threshold


def expiry_time(condition: Column, window_seconds: Column | int) -> Column:
    """Return a record's inclusive expiry time; null if it fails `condition` or arrived too late."""
    expires_at = add_seconds("log_ts", window_seconds)
    return F.when(condition & (expires_at >= F.col("arrived_at")), expires_at)


def with_expiry(
    records: DataFrame, window_seconds: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the arrival order columns, `keep_cols` and `expires_at` where `log_ts` is not null."""
    expires_at = expiry_time(is_error(), window_seconds).alias("expires_at")
    return records.dropna(subset="log_ts").select(
        *ARRIVAL_ORDER, *keep_cols, expires_at
    )


def materialize_error_arrivals(
    records: DataFrame, window_seconds: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize the result of `with_expiry` so that repeated scans do not re-parse payloads."""
    return materialize(with_expiry(records, window_seconds, keep_cols))


def count_pending_expiries(
    arrivals: DataFrame, keys: Sequence[str], counters: Mapping[str, str] = ERROR_COUNT
) -> DataFrame:
    """Count the expiring records for each of `counters`, per key and `expires_at` second."""
    expiries = F.posexplode(F.array(*counters.values())).alias("index", "expires_at")
    aggs = [
        F.count_if(F.col("index") == index).alias(name)
        for index, name in enumerate(counters)
    ]
    return (
        arrivals.dropna("all", subset=list(counters.values()))
        .select(*keys, expiries)
        .dropna(subset="expires_at")
        .groupBy(*keys, "expires_at")
        .agg(*aggs)
    )


def count_unexpired(
    arrivals: DataFrame,
    timeline: Timeline,
    counters: Mapping[str, str] = ERROR_COUNT,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Count each key's unexpired records at every arrival, including the current record.

    `counters` maps each output column to the expiry time column it replaces; all share one sort.
    `carried` is the output of `count_pending_expiries` for records that precede `arrivals`.
    """
    increments = {
        name: F.col(col).isNotNull().cast("long") for name, col in counters.items()
    }
    deltas = arrivals.withColumns(increments).drop(*counters.values())
    expiries = count_pending_expiries(
        timeline.placed(arrivals), timeline.slice_keys, counters
    )
    sign = F.col("_sign")
    signed = expiries.select(
        *timeline.keys, "expires_at", *counters, F.lit(-1).alias("_sign")
    )
    if carried is not None:
        signed = signed.unionByName(
            carried.withColumn("_sign", F.explode(F.lit([1, -1])))
        )
    # Synthetic rows sort first: their msg_id is null, as is arrived_at for carried increments.
    synthetic = signed.select(
        *timeline.keys,
        F.when(sign < 0, F.timestamp_micros(F.unix_micros("expires_at") + 1)).alias(
            "arrived_at"
        ),
        F.lit(None).alias("msg_id"),
        *((sign * F.col(name)).alias(name) for name in counters),
    )
    # Each increment expires exactly once, so a slice's expiry counts also give its arrival totals.
    summary = timeline.placed(synthetic).unionByName(expiries, allowMissingColumns=True)
    deltas = deltas.unionByName(synthetic, allowMissingColumns=True)
    return timeline.running_sums(deltas, list(counters), summary).dropna(
        subset="msg_id"
    )


def count_trailing_errors(
    records: DataFrame, window_seconds: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `msg_id`, the keys, `arrived_at` and trailing `error_count` per timestamped record."""
    arrivals, num_rows = materialize_with_count(
        with_expiry(records, window_seconds, keys)
    )
    counts = count_unexpired(arrivals, Timeline(arrivals, keys, size=num_rows))
    return counts.select("msg_id", *keys, "arrived_at", "error_count")
