"""Shuffle large numbers of small records as a few compressed blocks.

One Spark row per record would cost several times the size of the record itself. Instead, each row
is a block holding all of one batch's records for one bucket. A task loads one bucket into memory
at a time.

A large corpus needs millions of buckets, leaving about one record per bucket in each batch. In
that case the shuffle has two stages: blocks are first sent to bucket groups, where blocks from
many batches are repacked by bucket. This reduces each stage's fan-out to the square root of the
bucket count, and each task processes several buckets sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil, inf, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import to_binary_array, run_start_mask, run_starts_and_lengths
from tripline.llm.memory import Batches, map_batches

SHUFFLE_BLOCK_SCHEMA = "bucket int, records binary, payload binary"

_MAX_DIRECT_BUCKETS = 8_192
_BUCKETS_PER_TASK = 64
_REPACKED_BYTES = 16 << 20


def to_structured_array(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. The first sets the length; omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _pack_blocks(
    destinations: np.ndarray, records: np.ndarray, payloads: pa.Array | None
) -> pa.RecordBatch:
    """Pack records and payloads into one compressed block per distinct destination."""
    order = np.argsort(destinations, kind="stable")
    starts, lengths = run_starts_and_lengths(run_start_mask(destinations[order]))
    byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    record_blobs, payload_blobs = [], []
    for start, length in zip(starts, lengths):
        indices = order[start : start + length]
        # Transposing the bytes turns small numbers into long runs of zeros, which compress well.
        record_blobs.append(compress(byte_matrix.take(indices, axis=0).T.tobytes()))
        payload_bytes = (
            None if payloads is None else payloads.take(indices).buffers()[2]
        )
        payload_blobs.append(compress(payload_bytes) if payload_bytes else b"")
    return pa.record_batch(
        {
            "bucket": destinations[order[starts]].astype(np.int32),
            "records": pa.array(record_blobs, pa.binary()),
            "payload": pa.array(payload_blobs, pa.binary()),
        }
    )


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, bytes, bytes]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _unpack_blocks(
    blocks: Iterator[tuple[int, bytes, bytes]],
    dtype: np.dtype,
    target_bytes: float = inf,
) -> tuple[np.ndarray, bytearray]:
    """Decompress blocks into records and concatenated payloads until `target_bytes` is reached."""
    decompress = zstandard.ZstdDecompressor().decompress
    records, payloads = bytearray(), bytearray()
    for _, record_blob, payload_blob in blocks:
        columns = np.frombuffer(decompress(record_blob), np.uint8).reshape(
            dtype.itemsize, -1
        )
        records += columns.T.tobytes()
        payloads += decompress(payload_blob) if payload_blob else b""
        if len(records) + len(payloads) >= target_bytes:
            break
    return np.frombuffer(records, dtype), payloads


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles `dtype` records into `buckets`, with `district` buckets per first-stage group."""

    dtype: np.dtype
    buckets: int
    district: int

    @classmethod
    def to(cls, num_buckets: int, dtype: np.dtype) -> RecordShuffler:
        """Create a shuffler that uses one stage for small bucket counts and two for large ones."""
        return cls(
            dtype,
            num_buckets,
            1 if num_buckets <= _MAX_DIRECT_BUCKETS else ceil(sqrt(num_buckets)),
        )

    @property
    def _envelope(self) -> np.dtype:
        return np.dtype([("record", self.dtype), ("bucket", "u4"), ("size", "u4")])

    def pack(
        self, hashes: np.ndarray, records: np.ndarray, payloads: pa.Array | None = None
    ) -> pa.RecordBatch:
        """Pack records and optional payloads into blocks, bucketed by their 64-bit hashes."""
        bucket_ids = ((hashes >> 32) % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )
        if self.district > 1:
            sizes = 0 if payloads is None else pc.binary_length(payloads).to_numpy()
            records = to_structured_array(
                self._envelope, record=records, bucket=bucket_ids, size=sizes
            )
        return _pack_blocks(bucket_ids // self.district, records, payloads)

    def deliver(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[np.ndarray, bytearray], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle blocks, then apply `reduce_fn` to each bucket's records and concatenated payloads."""

        def reduce_buckets(batches: Batches) -> Batches:
            for _, bucket_blocks in groupby(_iter_blocks(batches), itemgetter(0)):
                yield from reduce_fn(*_unpack_blocks(bucket_blocks, self.dtype))

        return map_batches(self._by_bucket(blocks), reduce_buckets, schema)

    def _by_bucket(self, blocks: DataFrame) -> DataFrame:
        """Repartition so that each bucket's blocks are contiguous within one partition."""
        if self.district == 1:
            return blocks.repartitionById(self.buckets, "bucket")
        num_partitions = int(
            blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        buckets_per_task = min(ceil(self.buckets / num_partitions), _BUCKETS_PER_TASK)
        num_tasks = ceil(self.buckets / buckets_per_task)
        num_groups = ceil(self.buckets / self.district)
        # Salt each bucket group across several tasks. A retried map task picks the same salt.
        num_salts = ceil(num_tasks / num_groups)
        salted_key = F.col("bucket") * num_salts + F.spark_partition_id() % num_salts
        return (
            blocks.withColumn("lane", salted_key)
            .repartitionById(num_groups * num_salts, "lane")
            .drop("lane")
            .transform(map_batches, self._repack, SHUFFLE_BLOCK_SCHEMA)
            .repartitionById(num_tasks, F.expr(f"int(bucket div {buckets_per_task})"))
            .sortWithinPartitions("bucket")
        )

    def _repack(self, batches: Batches) -> Batches:
        blocks = _iter_blocks(batches)
        while True:
            envelopes, payload_bytes = _unpack_blocks(
                blocks, self._envelope, _REPACKED_BYTES
            )
            if not len(envelopes):
                return
            payloads = (
                to_binary_array(payload_bytes, envelopes["size"])
                if payload_bytes
                else None
            )
            yield _pack_blocks(
                envelopes["bucket"], envelopes["record"].copy(), payloads
            )
