"""Window aggregations over time series.

Rows are pre-aggregated per key and time bucket, mostly before the shuffle. Only those aggregates
are replicated into overlapping windows, so a window's cost does not grow with its event volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripline.functions.times import (
    MICROS_PER_SECOND,
    bucket_number,
    bucket_start,
    add_seconds,
)

_LOOKBACKS_PER_BLOCK = 24


def get_time_range(df: DataFrame, time_col: str) -> tuple[int | None, int | None]:
    """Return the minimum and maximum of `time_col` in epoch microseconds."""
    return tuple(
        df.agg(F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))).first()
    )


def sliding_window_sums(
    df: DataFrame,
    time_col: str,
    values: Mapping[str, Column],
    window_seconds: int,
    poll_seconds: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum `values` over sliding windows that end at each multiple of `poll_seconds`.

    A window includes its start and excludes its end, `window_end`. Empty windows are omitted.
    """
    if poll_seconds <= 0:
        raise ValueError(f"the poll interval must be positive, got {poll_seconds}")
    pane = bucket_start(time_col, gcd(window_seconds, poll_seconds)).alias("pane")
    first = bucket_number("pane", poll_seconds) + 1
    last = bucket_number(add_seconds("pane", window_seconds), poll_seconds)
    return (
        df.dropna(subset=time_col)
        .groupBy(pane, *keys)
        .agg(*(F.sum(value.cast("long")).alias(name) for name, value in values.items()))
        .withColumn("poll", F.explode(F.when(first <= last, F.sequence(first, last))))
        .groupBy(
            F.timestamp_seconds(F.col("poll") * poll_seconds).alias("window_end"), *keys
        )
        .agg(*(F.sum(name).alias(name) for name in values))
    )


def with_blockwise_windows(
    df: DataFrame,
    time_col: str,
    lookback_seconds: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the window columns from `build_columns`, which may look back at most `lookback_seconds`.

    `df` must have one row per key and timestamp. It is partitioned into time blocks, each of which
    overlaps the end of the previous block. The window is ordered by epoch microseconds.
    """
    block_seconds = max(lookback_seconds, 1) * _LOOKBACKS_PER_BLOCK
    row_block = bucket_number(time_col, block_seconds)
    blocks = F.sequence(
        row_block, bucket_number(add_seconds(time_col, lookback_seconds), block_seconds)
    )
    return (
        df.select(
            "*",
            F.unix_micros(time_col).alias("_micros"),
            F.explode(blocks).alias("_block"),
        )
        .withColumns(
            dict(build_columns(Window.partitionBy("_block", *keys).orderBy("_micros")))
        )
        .where(F.col("_block") == row_block)
        .drop("_block", "_micros")
    )


def with_rolling_sums(
    df: DataFrame,
    time_col: str,
    values: Mapping[str, Column],
    lookback_seconds: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add rolling sums of `values` over the trailing `lookback_seconds`, bounds inclusive."""

    def build_sums(window: WindowSpec) -> dict[str, Column]:
        # Two cumulative sums take one pass each, whereas a sliding frame is recomputed per row.
        expired = window.rangeBetween(
            Window.unboundedPreceding, -lookback_seconds * MICROS_PER_SECOND - 1
        )
        return {
            name: F.sum(value).over(window)
            - F.coalesce(F.sum(value).over(expired), F.lit(0))
            for name, value in values.items()
        }

    return with_blockwise_windows(df, time_col, lookback_seconds, build_sums, keys)
