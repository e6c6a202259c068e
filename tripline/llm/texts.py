"""Text batches stored as contiguous byte buffers, and helpers for building Arrow UDFs on them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tripline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slices_by_size,
    concat_ranges,
    mix64,
    to_struct_array,
)
from tripline.llm.memory import limit_arrow_batches, release_memory

# This batch size keeps intermediate arrays in the CPU cache.
BATCH_BYTES = 1 << 20
# Per-row overhead, so that batches of empty texts are bounded too.
_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of the byte values matching a regex, for `TextBatch.marks`."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NOT_ASCII_PUNCTUATION = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


class WordSpans(NamedTuple):
    """The ordered byte spans of the words in a batch, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TextBatch:
    """Texts concatenated in `raw`, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, lower_ascii: bool = False):
        empty, newline = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
        filled = column.cast(pa.large_binary()).fill_null(empty)
        self.lengths = pc.binary_length(filled).to_numpy()
        offsets = lengths_to_offsets(self.lengths + 1)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.size = int(offsets[-1])
        joined = pc.binary_join_element_wise(filled, empty, newline).buffers()[2]
        # Pad with spaces so an 8-byte read is safe from any position.
        raw = b"".join([joined[: self.size] if self.size else b"", b" " * 8])
        self.raw = raw.lower() if lower_ascii else raw

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def octets(self) -> np.ndarray:
        """A uint8 view of the buffer."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def eights(self) -> np.ndarray:
        """A view of the little-endian uint64 starting at each byte offset."""
        return np.ndarray(self.size + 1, "<u8", self.raw, strides=(1,))

    def marks(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions within each text. `positions` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))

    def words(self, word_mask: np.ndarray) -> WordSpans:
        """Return the maximal True runs of `word_mask`, which must be False at spaces and newlines."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
        return WordSpans(starts, ends, self.count(starts))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of sorted, non-overlapping spans."""
        offsets = np.zeros(2 * len(starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = starts, ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each span."""

        def hash_chunks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
            return mix64(
                self.eights[positions]
                & _LOW_BYTE_MASKS[np.minimum(limits - positions, 8)]
            )

        lengths = ends - starts
        sums = hash_chunks(starts, ends) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        extra_hashes = mix64(
            hash_chunks(starts[span_ids] + offsets, ends[span_ids])
            + offsets.astype(np.uint64)
        )
        np.add.at(sums, span_ids, extra_hashes)
        return mix64(sums)


def text_batch_slices(
    column: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a text column into row slices of about `max_bytes`, never splitting a single text."""
    return slices_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def word_windows(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and text index of each `width`-word window within a text."""
    window_counts = np.maximum(counts - width + 1, 0)
    return concat_ranges(
        lengths_to_offsets(counts)[:-1], window_counts
    ), lengths_to_segment_ids(window_counts)


def make_batched_udf(
    kernel: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that returns a struct matching `schema`. Its first input must be text.

    `kernel` takes Arrow column slices with about `max_bytes` of text and returns the struct fields.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            to_struct_array(**kernel(*(column[row_slice] for column in columns))).cast(
                arrow_type
            )
            for row_slice in text_batch_slices(columns[0], max_bytes)
        ]
        release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    limit_arrow_batches(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops Spark from evaluating it once
    # for a filter and again for the projection.
    return F.arrow_udf(apply, spark_type).asNondeterministic()
