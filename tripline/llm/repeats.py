"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Identical windows must reach the same task to be sorted together, but shuffling every window would
move fifty times the corpus size. Instead, windows are partitioned by their *anchor* (minimizer),
the minimum hash of the short substrings they contain. Identical windows have the same anchor and
adjacent windows usually do too, so a *run* of them is shuffled as a single substring (Li et al.,
2013; Deorowicz et al., 2015).

1. Shuffle only the anchors. A run with a unique anchor cannot be a duplicate and is filtered out.
2. Shuffle the remaining runs with their bytes and radix-sort their suffixes up to the window
   length. In each group of identical windows, those outside the earliest document are duplicates.
3. Merge the duplicate windows into spans and join them back to the documents.

Hashes only determine where bytes are compared, so the result is exact. The bucket count scales
with the corpus. To limit skew, windows with a hot anchor (from boilerplate or heavily duplicated
documents, for example) are first deduplicated map-side, and the remaining ones are partitioned by
a hash of the whole window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_binary_array,
    in_duplicate_run,
    to_list_array,
    merge_spans,
    lengths_to_segment_ids,
    slices_by_size,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    mix64,
    to_struct_array,
)
from tripline.llm.columns import temp_column_name, with_struct_fields
from tripline.llm.memory import Batches, map_batches
from tripline.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    RecordShuffler,
    to_structured_array,
)
from tripline.llm.radix import repeated_windows
from tripline.llm.spans import SPANS_SCHEMA, byte_slices, remaining_text
from tripline.llm.texts import TextBatch, text_batch_slices
from tripline.sources.scratch import materialize, scratch_scope

WINDOW_BYTES = 50

_BUCKET_BYTES = 12 << 20
_SHUFFLE_BLOCK_BYTES = 8 << 20
_ITEMS_PER_CHUNK = 1 << 16
_SAMPLES_PER_HOT_ANCHOR = 24
_MAX_HOT_ANCHORS = 1_000_000

# A run is `count` consecutive windows from byte `start` of a document. `version` is a text hash
# that distinguishes rows with the same id. `key` holds the partition hash bits not used to pick
# the bucket; 0 marks a run that was already resolved map-side and is only passed through.
_RUN_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("version", "i8"),
        ("start", "i4"),
        ("count", "i4"),
        ("key", "u4"),
    ]
)


def _anchor_runs(
    texts: TextBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, window count and anchor of each run."""
    ngram_bytes = max(2 * window // 5, 1)
    ngrams_per_window = window - ngram_bytes + 1
    chunk_runs = []
    start_limits = np.maximum(texts.ends - window + 1, texts.starts)
    is_boundary = np.zeros(texts.size + 1, bool)
    is_boundary[texts.starts] = is_boundary[start_limits] = True
    for chunk_start in range(0, max(texts.size - window, 1), _ITEMS_PER_CHUNK):
        words64 = texts.eights[
            chunk_start : chunk_start + _ITEMS_PER_CHUNK + window - 1
        ].copy()
        num_ngrams = max(len(words64) - ngram_bytes + 1, 0)
        hashes = (words64[:num_ngrams] << 8 * max(8 - ngram_bytes, 0)) * GOLDEN_RATIO_64
        for offset in range(ngram_bytes - 8, 0, -8):
            hashes ^= hashes >> 29
            hashes += words64[offset : offset + num_ngrams]
            hashes *= GOLDEN_RATIO_64
        num_covered = 1
        while num_covered < ngrams_per_window:
            step = min(num_covered, ngrams_per_window - num_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered = num_covered + step
        starts, counts = run_starts_and_lengths(
            run_start_mask(hashes)
            | is_boundary[chunk_start : chunk_start + len(hashes)]
        )
        chunk_runs.append((starts + chunk_start, counts, hashes[starts]))
    starts, counts, anchors = map(np.concatenate, zip(*chunk_runs))
    in_bounds = starts < np.repeat(start_limits, texts.count(starts))
    return starts[in_bounds], counts[in_bounds], mix64(anchors[in_bounds])


def _extract_span_bytes(
    texts: TextBatch, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract the bytes of each span. Spans may overlap."""
    index_chunks = (
        concat_ranges(starts[chunk], lengths[chunk])
        for chunk in slices_by_size(lengths, _ITEMS_PER_CHUNK)
    )
    return to_binary_array(
        b"".join(texts.octets.take(indices) for indices in index_chunks), lengths
    )


def _seen_earlier(
    texts: TextBatch, positions: np.ndarray, doc_ids: np.ndarray, window: int
):
    """Return a mask of the windows that match another input window with a smaller document id."""
    indices, is_group_start = repeated_windows(texts, positions, window)
    starts, sizes = run_starts_and_lengths(is_group_start)
    matched_doc_ids = doc_ids[indices]
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[indices] = matched_doc_ids > np.repeat(
        np.minimum.reduceat(matched_doc_ids, starts), sizes
    )
    return is_duplicate


def _runs_for_selected_windows(runs: np.ndarray, is_selected: np.ndarray) -> np.ndarray:
    """Return the sub-runs that cover only the selected windows, marked as resolved (`key` 0)."""
    run_ids = lengths_to_segment_ids(runs["count"])
    starts, counts = run_starts_and_lengths(run_start_mask(run_ids, is_selected))
    starts, counts = starts[is_selected[starts]], counts[is_selected[starts]]
    selected_runs = runs.take(run_ids[starts])
    selected_runs["start"] += (
        starts - lengths_to_offsets(runs["count"])[run_ids[starts]]
    )
    selected_runs["count"], selected_runs["key"] = counts, 0
    return selected_runs


@dataclass(frozen=True)
class _RepeatSearch:
    """The map and reduce steps of a duplicate search, in execution order."""

    window: int
    post: RecordShuffler
    hot_anchors: np.ndarray | None = None

    def list_anchors(self, batches: Batches) -> Batches:
        """Yield the anchor of every run."""
        for batch in batches:
            for chunk in text_batch_slices(batch["text"]):
                anchors = _anchor_runs(TextBatch(batch["text"][chunk]), self.window)[2]
                yield pa.record_batch({"anchor": anchors.view(np.int64)})

    def send_anchors(self, batches: Batches) -> Batches:
        """Emit runs without their bytes, partitioned by anchor (or by `doc_id` for hot anchors)."""
        for batch in batches:
            for chunk in text_batch_slices(batch["text"], _SHUFFLE_BLOCK_BYTES):
                texts = TextBatch(batch["text"][chunk])
                starts, counts, anchors = _anchor_runs(texts, self.window)
                row_ids = lengths_to_segment_ids(texts.count(starts))
                doc_ids = batch["doc_id"][chunk].to_numpy()[row_ids]
                runs = to_structured_array(
                    _RUN_DTYPE,
                    doc_id=doc_ids,
                    start=starts - texts.starts[row_ids],
                    count=counts,
                )
                is_hot = np.isin(anchors, self.hot_anchors)
                yield self._send_home(runs[is_hot])
                yield self._send(anchors[~is_hot], runs.compress(~is_hot))

    def match_anchors(self, runs: np.ndarray, _: bytearray) -> Batches:
        """Emit a bucket's runs whose anchor occurs more than once, partitioned by `doc_id`."""
        order = np.argsort(runs["key"])
        is_candidate = runs["key"] == 0
        is_candidate[order[in_duplicate_run(run_start_mask(runs["key"][order]))]] = True
        yield self._send_home(runs.compress(is_candidate))

    def send_bytes(self, batches: Batches) -> Batches:
        """Emit candidate runs with their bytes, partitioned to co-locate identical windows."""
        for batch in batches:
            for chunk in text_batch_slices(batch["text"], _SHUFFLE_BLOCK_BYTES // 4):
                passages = batch[chunk]
                texts = TextBatch(passages["text"])
                starts, counts, anchors = _anchor_runs(texts, self.window)
                row_ids = lengths_to_segment_ids(texts.count(starts))
                runs = to_structured_array(
                    _RUN_DTYPE,
                    doc_id=passages["doc_id"].to_numpy()[row_ids],
                    version=passages["version"].to_numpy()[row_ids],
                    start=passages["start"].to_numpy()[row_ids]
                    + starts
                    - texts.starts[row_ids],
                    count=counts,
                )
                hot = np.isin(anchors, self.hot_anchors)
                payloads = _extract_span_bytes(
                    texts, starts[~hot], counts[~hot] + self.window - 1
                )
                yield self._send(anchors[~hot], runs.compress(~hot), payloads)
                hot = np.flatnonzero(hot)[np.argsort(anchors[hot], kind="stable")]
                for hot_chunk in slices_by_size(counts[hot], _ITEMS_PER_CHUNK):
                    yield from self._send_hot(
                        texts, starts[hot[hot_chunk]], runs[hot[hot_chunk]]
                    )

    def sort_bucket(self, runs: np.ndarray, payload_bytes: bytearray) -> Batches:
        """Sort a bucket's suffixes a few keys at a time and emit duplicate windows by `doc_id`."""
        duplicate_runs = [runs[runs["key"] == 0]]
        runs = runs.compress(runs["key"] != 0)
        payloads = to_binary_array(payload_bytes, runs["count"] + self.window - 1)
        order = np.argsort(runs["key"])
        group_starts, group_sizes = run_starts_and_lengths(
            run_start_mask(runs["key"][order])
        )
        offsets = lengths_to_offsets(group_sizes)
        for key_slice in slices_by_size(
            np.add.reduceat(runs["count"][order], group_starts), _ITEMS_PER_CHUNK
        ):
            indices = order[offsets[key_slice.start] : offsets[key_slice.stop]]
            texts = TextBatch(payloads.take(indices))
            chunk_runs = runs.take(indices)
            positions = concat_ranges(texts.starts, chunk_runs["count"])
            doc_ids = np.repeat(chunk_runs["doc_id"], chunk_runs["count"])
            is_duplicate = _seen_earlier(texts, positions, doc_ids, self.window)
            duplicate_runs.append(_runs_for_selected_windows(chunk_runs, is_duplicate))
        yield self._send_home(np.concatenate(duplicate_runs))

    def gather_spans(self, runs: np.ndarray, _: bytearray) -> Batches:
        """Merge a bucket's runs into byte spans, yielding one row per `doc_id` and `version`."""
        runs = runs.take(np.lexsort((runs["version"], runs["doc_id"])))
        is_doc_start = run_start_mask(runs["doc_id"], runs["version"])
        starts = ((np.cumsum(is_doc_start) - 1) << 32) + runs["start"]
        starts, ends = merge_spans(starts, starts + runs["count"] + self.window - 1)
        spans = to_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": runs["doc_id"][is_doc_start],
                "version": runs["version"][is_doc_start],
                "spans": to_list_array(spans, np.bincount(starts >> 32)),
            }
        )

    def _send_hot(
        self, texts: TextBatch, starts: np.ndarray, runs: np.ndarray
    ) -> Batches:
        positions = concat_ranges(starts, runs["count"])
        run_ids = lengths_to_segment_ids(runs["count"])
        is_duplicate = _seen_earlier(
            texts, positions, runs["doc_id"][run_ids], self.window
        )
        yield self._send_home(_runs_for_selected_windows(runs, is_duplicate))
        positions = positions[~is_duplicate]
        run_ids = run_ids[~is_duplicate]
        single_window_runs = runs.take(run_ids)
        single_window_runs["start"] += positions - starts[run_ids]
        single_window_runs["count"] = 1
        payloads = _extract_span_bytes(
            texts, positions, np.full(len(positions), self.window)
        )
        yield self._send(
            texts.hashes(positions, positions + self.window),
            single_window_runs,
            payloads,
        )

    def _send(
        self, hashes: np.ndarray, runs: np.ndarray, payloads: pa.Array | None = None
    ):
        runs["key"] = np.maximum(hashes.astype(np.uint32), 1)
        return self.post.pack(hashes, runs, payloads)

    def _send_home(self, runs: np.ndarray) -> pa.RecordBatch:
        return self.post.pack(mix64(runs["doc_id"]), runs)


def _plan_search(texts: DataFrame, window: int, bucket_bytes: int) -> _RepeatSearch:
    """Choose the bucket count and find hot anchors, which would each fill an eighth of a bucket.

    Hot anchors are estimated from a sample. This affects only load balancing, not the result.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, ceil(total_bytes / bucket_bytes))
    search = _RepeatSearch(window, RecordShuffler.to(num_buckets, _RUN_DTYPE))
    runs_per_bucket = total_bytes / num_buckets / (0.3 * window + 1)
    sample_fraction = min(1.0, 8 * _SAMPLES_PER_HOT_ANCHOR / max(runs_per_bucket, 1))
    hot_anchors = (
        texts.select("text")
        .sample(sample_fraction, seed=0)
        .transform(map_batches, search.list_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
        .where(F.col("count") >= _SAMPLES_PER_HOT_ANCHOR)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return replace(
        search, hot_anchors=hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64)
    )


def _find_duplicate_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the duplicate `spans` for each `doc_id` and `version` that has any."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    ).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= window))
    search = _plan_search(texts, window, bucket_bytes)

    def map_reduce_spans(df: DataFrame, map_fn, reduce_fn) -> DataFrame:
        matched_blocks = search.post.deliver(
            map_batches(df, map_fn, SHUFFLE_BLOCK_SCHEMA),
            reduce_fn,
            SHUFFLE_BLOCK_SCHEMA,
        )
        schema = f"doc_id bigint, version bigint, spans {SPANS_SCHEMA}"
        return search.post.deliver(matched_blocks, search.gather_spans, schema)

    with scratch_scope(docs.sparkSession) as materialize_result:
        candidates = materialize(
            map_reduce_spans(texts, search.send_anchors, search.match_anchors)
        )
        starts = F.col("spans.start")
        ends = F.col("spans.end")
        span_bytes = byte_slices(F.col("text"), starts, ends)
        passages = (
            texts.join(candidates.drop("version"), "doc_id")
            .select("doc_id", F.xxhash64("text"), starts, span_bytes)
            .toDF("doc_id", "version", "start", "text")
            .select("doc_id", "version", F.inline(F.arrays_zip("start", "text")))
        )
        return materialize_result(
            map_reduce_spans(passages, search.send_bytes, search.sort_bucket)
        )


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Add `repeats`: the maximal byte spans of `text` that duplicate text in earlier documents.

    A byte is a duplicate if it lies in a substring of `window` UTF-8 bytes that also occurs in a
    document with a smaller `doc_id`. Repeats within one document are ignored, and matches never
    cross document boundaries. Each task sorts the data derived from about `bucket_bytes` of the
    corpus at a time.

    All rows are returned. Null or short texts have no spans, and long texts are not truncated. Rows
    with the same id are not deduplicated against each other, and each gets the spans for its own
    text. Rows with a null id are excluded from matching. An existing `repeats` column is replaced.
    """
    if window < 1:
        raise ValueError(f"the window must be at least one byte, got {window}")
    match_col = temp_column_name()
    duplicate_spans = _find_duplicate_spans(docs, window, bucket_bytes).select(
        F.struct("*").alias(match_col)
    )
    join_condition = [
        F.col("doc_id") == F.col(match_col)["doc_id"],
        F.xxhash64(F.col("text").cast("binary")) == F.col(match_col)["version"],
    ]
    spans = F.coalesce(F.col(match_col)["spans"], F.array().cast(SPANS_SCHEMA)).alias(
        "repeats"
    )
    return with_struct_fields(
        docs.join(duplicate_spans, join_condition, "left"), F.struct(spans)
    ).drop(match_col)


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text` and drop rows that become empty.

    A partially covered multibyte character is removed entirely. Rows without repeats are unchanged.
    """
    row_col = temp_column_name()
    with_repeats = find_repeats(
        docs.select("doc_id", "text", _row_without_text(docs).alias(row_col)), window
    )
    deduplicated = with_repeats.withColumn(
        "text", remaining_text(F.col("text"), F.col("repeats"))
    )
    filtered = deduplicated.where((F.size("repeats") == 0) | (F.col("text") != ""))
    return filtered.select(
        F.col(row_col).withField("text", F.col("text")).alias(row_col)
    ).select(f"{row_col}.*")


def _row_without_text(docs: DataFrame) -> Column:
    """Pack all columns into a struct, with `text` set to an empty string."""
    return F.struct(docs["*"]).withField("text", F.lit(""))
