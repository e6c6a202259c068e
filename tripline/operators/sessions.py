"""Sessionization: split each key's events wherever the inactivity gap exceeds a limit.

Events in a time bucket as wide as the gap limit always belong to the same session. Each bucket is
therefore pre-aggregated to a span before the shuffle, and only spans are sorted. Even a hot key
has just one row per bucket, regardless of its event count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import MICROS_PER_SECOND, bucket_number, micros_between


def to_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *aggs: Column,
) -> DataFrame:
    """Aggregate events to one row per key and `bucket`, with `first_at`, `last_at` and `aggs`."""
    return events.groupBy(
        *keys, bucket_number(time_col, gap_seconds).alias("bucket")
    ).agg(F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggs)


def roll_up_spans(spans: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Re-aggregate spans by a subset of their original grouping keys."""
    return spans.groupBy(*keys, "bucket").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *aggs
    )


def with_session_start(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Forward-fill values from the first span of each session. Spans may overlap.

    `column_map` maps output columns to columns of that first span. By default, adds `started_at`.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        micros_between(prev_max_end, "first_at") > gap_seconds * MICROS_PER_SECOND
    )
    start_values = {
        target: F.last(F.when(F.col("_opens"), F.col(source)), ignorenulls=True).over(
            window
        )
        for target, source in (column_map or {"started_at": "first_at"}).items()
    }
    flagged = spans.withColumn("_opens", F.coalesce(exceeds_gap, F.lit(True)))
    return flagged.withColumns(start_values).drop("_opens")
