"""Restore arrival order across the partitions of a topic.

A broker only guarantees ordering within a partition. A micro-batch may read further ahead in one
partition than in another, so the next batch can contain records that arrived earlier. Buffering
records until the other partitions catch up gives order-dependent jobs exact results, at the cost
of a little latency.
"""

from __future__ import annotations

import logging
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import MICROS_PER_SECOND, timestamp_lit_from_micros
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.sources.datasets import LOG_SCHEMA, MESSAGE_SCHEMA
from tripline.sources.scratch import (
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
    time_statistics,
)
from tripline.sources.state import StateStore
from tripline.sources.table import Step, Table, partition_by_date
from tripline.streaming.runner import process_available

GRACE_SECONDS = 120

# A position in arrival order is [epoch microseconds, msg_id]. This sentinel is the minimum of both.
_NEVER = -(2**63)
_START = [_NEVER, _NEVER]

_log = logging.getLogger(__name__)


class OrderedJob(Protocol):
    """A job that requires records in arrival order. `columns` is the DDL of its extra columns."""

    columns: str

    def process(self, records: DataFrame, step: Step) -> None: ...


def _position() -> Column:
    return F.array(F.unix_micros("arrived_at"), "msg_id")


def _is_before(position: list[int]) -> Column:
    micros = position[0]
    arrival_us = F.unix_micros("arrived_at")
    return (arrival_us < micros) | (arrival_us == micros) & (
        F.col("msg_id") < position[1]
    )


class ReorderBuffer:
    """Buffers records in the `waiting` table and releases them to a job in arrival order.

    A record is released once each of the topic's `partitions` has delivered a later one, or once
    any record has arrived more than `grace_seconds` after it. If neither is set, all records are
    buffered until `flush`, which gives exact results regardless of batch boundaries. A record read
    after later ones have been released is written to the `late` table instead.

    The position advances only after the job finishes, so a replayed micro-batch releases the same
    records again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: OrderedJob,
        grace_seconds: int | None = None,
        partitions: int | None = None,
    ):
        full_schema = f"{MESSAGE_SCHEMA}, {LOG_SCHEMA}"
        job_schema = f"msg_id bigint, arrived_at timestamp, topic_partition bigint, {job.columns}"
        self.late = Table(
            spark, f"{path}/late", full_schema, partition_by_date("arrived_at")
        )
        self.waiting = Table(
            spark, f"{path}/waiting", f"{job_schema}, late struct<{full_schema}>"
        )
        self._state = StateStore(spark, f"{path}/position")
        self._job = job
        self._grace_seconds = grace_seconds
        self._partitions = partitions

    def process(self, records: DataFrame, step: Step) -> None:
        """Buffer a micro-batch and release the records that are older than the watermark."""
        if self._state.has(step):
            return
        if self._state.notes().get("flushing"):
            self.flush()
        state = {"released": _START, "latest": {}, **self._state.notes()}
        records, is_late = self._judge(records, state)
        missing_fields = [
            field for field in self.late.schema if field.name not in records.columns
        ]
        padded = records.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
        )
        flagged = padded.withColumn(
            "late", F.when(is_late, F.struct(*self.late.schema.names))
        )
        metrics = [F.max(_position()).alias("position"), F.count("late").alias("late")]
        buffered, partition_metrics = self._take(flagged, step, metrics)
        if late_count := sum(row.late for row in partition_metrics):
            self.late.append(buffered.dropna(subset="late").select("late.*"), step)
            _log.warning(
                "%d records of batch %d are in %s",
                late_count,
                step.number,
                self.late.path,
            )
        for row in partition_metrics:
            partition = str(row.partition)
            state["latest"][partition] = max(
                row.position, state["latest"].get(partition, _START)
            )
        self._release([self._due_before(state), _NEVER], step, state)

    def flush(self) -> None:
        """Release all buffered records. Call this at the end of the input."""
        state = self._state.notes()
        if (
            state.get("latest")
            and (latest := max(state["latest"].values())) >= state["released"]
        ):
            self._state.save(None, flushing=True)
            state |= {"flushing": False, "flushes": state.get("flushes", 0) + 1}
            with scratch_scope(self.waiting.spark):
                self._release(
                    [latest[0], latest[1] + 1], Step("flush", state["flushes"]), state
                )

    def _take(
        self, records: DataFrame, step: Step, metrics: list[Column]
    ) -> tuple[DataFrame, list[Row]]:
        """Append records to `waiting` and return them with `metrics` per non-empty partition."""
        # Without a partition count, no grouping is needed, so observe the metrics during the write.
        if not self._partitions and not self.waiting.has(step):
            observation = Observation()
            buffered = self.waiting.append(records.observe(observation, *metrics), step)
            return buffered, (
                [Row(partition=0, **observation.get)]
                if observation.get["position"]
                else []
            )
        buffered = self.waiting.append(records, step)
        partition = F.pmod(
            F.coalesce("topic_partition", F.lit(0)), self._partitions or 1
        )
        return (
            buffered,
            buffered.groupBy(partition.alias("partition")).agg(*metrics).collect(),
        )

    def _judge(
        self, records: DataFrame, state: dict[str, Any]
    ) -> tuple[DataFrame, Column]:
        """Return the records and a predicate that identifies the late ones."""
        return records, _is_before(state["released"])

    def _due_before(self, state: dict[str, Any]) -> int:
        """Return the watermark in epoch microseconds. No earlier records are expected."""
        latest_arrivals = [micros for micros, _ in state["latest"].values()]
        watermark = _NEVER
        if len(latest_arrivals) == self._partitions:
            watermark = min(latest_arrivals)
        if latest_arrivals and self._grace_seconds is not None:
            watermark = max(
                watermark,
                max(latest_arrivals) - self._grace_seconds * MICROS_PER_SECOND,
            )
        return watermark

    def _release(self, cutoff: list[int], step: Step, state: dict[str, Any]) -> None:
        released = state["released"]
        release_all = cutoff > max(state["latest"].values(), default=cutoff)
        pending = self.waiting.read().where(F.isnull("late") & ~_is_before(released))
        ready = pending.where(_is_before(cutoff)).drop("late")
        if should_release := cutoff > released and (release_all or not ready.isEmpty()):
            self._job.process(ready, step)
        self._state.save(step, **state | {"released": max(cutoff, released)})
        if should_release:
            # Parquet predicate pushdown can skip released records by timestamp, but not by position.
            is_recent = F.col("arrived_at") >= timestamp_lit_from_micros(cutoff[0])
            remaining = (
                None if release_all else pending.where(is_recent & ~_is_before(cutoff))
            )
            self.waiting.swap(self.waiting.folders(), remaining)


class ReadOrderBuffer(ReorderBuffer):
    """A reorder buffer that uses consumer read times to make lateness independent of batching.

    A record is late if one with an earlier `read_at` arrived more than `grace_seconds` after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: OrderedJob,
        grace_seconds: int = GRACE_SECONDS,
    ):
        super().__init__(spark, path, job, grace_seconds)

    def _take(
        self, records: DataFrame, step: Step, metrics: list[Column]
    ) -> tuple[DataFrame, list[Row]]:
        # Every micro-batch leaves a few records buffered, which are later looked up by timestamp.
        with time_statistics(records.sparkSession):
            return super()._take(records, step, metrics)

    def _judge(
        self, records: DataFrame, state: dict[str, Any]
    ) -> tuple[DataFrame, Column]:
        # The last poll may continue in the next micro-batch, so track the maximum arrival time
        # both with and without it.
        last_poll, max_before_poll, max_arrival = state.get("polls", [_NEVER] * 3)
        arrival_us = F.unix_micros("arrived_at")
        poll_us = F.unix_micros("read_at")
        required_columns = {
            "read_at",
            *self.late.schema.names,
            *self.waiting.schema.names,
        }
        records = records.select(
            [name for name in records.columns if name in required_columns]
        )
        with time_statistics(records.sparkSession):
            records, (row_count, batch_max_poll, batch_max_arrival) = (
                materialize_with_metrics(
                    records, F.count("*"), F.max(poll_us), F.max(arrival_us)
                )
            )
        prior_max = F.when(poll_us > last_poll, max_arrival).otherwise(max_before_poll)
        order = ["read_at", *ARRIVAL_ORDER]
        arrivals = records.select(
            *order, F.greatest(arrival_us, prior_max).alias("clock")
        )
        # Observe the maximum arrival time before the latest poll in the same pass that samples the
        # timeline's range boundaries.
        observation = Observation()
        max_expr = F.greatest(
            F.max(F.when(poll_us < batch_max_poll, arrival_us)), F.lit(max_arrival)
        )
        late_ids = (
            Timeline(
                records.observe(observation, max_expr.alias("clock")),
                order=order,
                size=row_count,
            )
            .running_maxima(arrivals, ["clock"])
            .where(
                F.col("clock") > arrival_us + self._grace_seconds * MICROS_PER_SECOND
            )
            .select("msg_id", F.lit(True).alias("overtaken"))
        )
        if row_count and batch_max_poll > last_poll:
            last_poll = batch_max_poll
            max_before_poll = observation.get["clock"]
        state["polls"] = [
            last_poll,
            max_before_poll,
            max(max_arrival, batch_max_arrival) if row_count else max_arrival,
        ]
        is_late = F.isnotnull("overtaken") | _is_before(state["released"])
        return records.join(late_ids, "msg_id", "left"), is_late

    def _due_before(self, state: dict[str, Any]) -> int:
        return max(state["polls"][1] - self._grace_seconds * MICROS_PER_SECOND, _NEVER)


def process_available_in_order(records: DataFrame, job: OrderedJob) -> None:
    """Run a new job over all currently available records of a stream, in arrival order."""
    buffer = ReorderBuffer(
        records.sparkSession, new_scratch_path(records.sparkSession), job
    )
    process_available(records, buffer.process)
    buffer.flush()
