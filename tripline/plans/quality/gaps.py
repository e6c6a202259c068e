"""Detect offset gaps and silent producers, which error counts miss. Payloads are not read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from tripline.operators.sessions import to_spans
from tripline.operators.timeline import Timeline
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize

_WORD_BITS = 64


def _build_offset_bitmaps(captured: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Pack offsets into 64-bit `captured` and `redelivered` bitmaps per partition and `base`."""
    base = F.col("msg_offset").bitwiseAND(-_WORD_BITS).alias("base")
    mask = F.expr(f"shiftleft(1L, int(msg_offset & {_WORD_BITS - 1}))")
    return (
        captured.select("topic_partition", base, mask, F.lit(0))
        .union(redelivered.select("topic_partition", base, F.lit(0), mask))
        .toDF("topic_partition", "base", "captured", "redelivered")
        .groupBy("topic_partition", "base")
        .agg(
            F.bit_or("captured").alias("captured"),
            F.bit_or("redelivered").alias("redelivered"),
        )
    )


def _extract_gap_markers(bitmaps: DataFrame) -> DataFrame:
    """Extract gap boundaries and recovered offsets from the bitmaps.

    `step` is -1 at the first offset of a gap and 1 at the first offset after it. `recovered` flags
    offsets found only in the redelivery. Each bitmap is processed independently; when a run of
    offsets continues into the next bitmap, the two boundary steps cancel out.
    """
    position = F.col("place")

    def get_bit(bitmap: str, index: Column) -> Column:
        return F.when(
            index.between(0, _WORD_BITS - 1), F.getbit(bitmap, index)
        ).otherwise(0)

    step = get_bit("captured", position) - get_bit("captured", position - 1)
    recovered = get_bit("redelivered", position) * (1 - get_bit("captured", position))
    marker_filter = "step != 0 OR recovered = 1"
    return (
        bitmaps.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS))))
        .withColumns(
            {
                "msg_offset": F.try_add("base", position),
                "step": step,
                "recovered": recovered,
            }
        )
        .where(marker_filter)
        .dropna(subset="msg_offset")
        .groupBy("topic_partition", "msg_offset")
        .agg(F.sum("step").alias("step"), F.sum("recovered").alias("recovered"))
        .where(marker_filter)
    )


def find_offset_gaps(captured: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition and count the redelivered offsets in each.

    Offsets are packed into bitmaps before the shuffle, and only the gap markers are sorted.
    """
    markers = materialize(
        _extract_gap_markers(_build_offset_bitmaps(captured, redelivered))
    )
    offset, step = F.col("msg_offset"), F.col("step")
    gap_start = F.max(F.when(step < 0, offset))
    gap_end = F.max(F.when(step > 0, offset - 1))
    return (
        Timeline(markers, ["topic_partition"], ["msg_offset"])
        .running_sums(markers.withColumn("gap", (step < 0).cast("int")), ["gap"])
        .groupBy("topic_partition", "gap")
        .agg(
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            (gap_end - gap_start + 1).alias("missing"),
            F.sum("recovered").alias("recovered"),
        )
        # Drop the open-ended ranges before a partition's first message and after its last.
        .dropna(subset="missing")
        .drop("gap")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in the captured topic and how many offsets redelivery recovers.

    Returns one row per gap with `topic_partition`, `first_missing`, `last_missing` and the counts
    of `missing` and `recovered` offsets.
    """
    redelivered = read_table(spark, data_dir, "log_redelivery")
    return find_offset_gaps(read_table(spark, data_dir, "log_topic"), redelivered)


def find_silences(messages: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find each producer's periods of inactivity longer than `threshold_seconds`.

    An ongoing silence is measured up to the topic's last message.
    """
    spans = to_spans(messages, ["producer_id"], "arrived_at", threshold_seconds)
    last_arrival = messages.agg(F.max("arrived_at")).scalar()
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("producer_id").orderBy("first_at")
    )
    duration_us = micros_between("silent_from", F.coalesce("resumed_at", last_arrival))
    return (
        spans.dropna(subset="producer_id")
        .select("producer_id", "last_at", resumed_at)
        .toDF("producer_id", "silent_from", "resumed_at")
        .withColumn("silence_us", duration_us)
        .where(F.col("silence_us") > threshold_seconds * MICROS_PER_SECOND)
    )


def producer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report producers that sent no messages for over an hour.

    Returns `producer_id`, the last arrival before the silence (`silent_from`), the first after it
    (`resumed_at`, null if ongoing) and the duration `silence_us`. A producer that is down logs no
    errors, so no other alert detects it.
    """
    return find_silences(read_table(spark, data_dir, "log_topic"))
