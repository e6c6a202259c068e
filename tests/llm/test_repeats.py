"""Tests for repeated passage detection against a brute-force index of all windows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import gaps, repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import row_multiset, fail_first_task_attempts
from tripline.llm import parcels, repeats
from tripline.llm.queries import repeated_passages
from tripline.llm.radix import repeated_windows
from tripline.llm.repeats import find_repeats, remove_repeats
from tripline.llm.texts import TextBatch


def edge_case_rows() -> list[tuple]:
    rng = Random(2)
    passage = random_text(rng, 25)
    duplicate_text = random_text(rng, 80)
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:150_000],
        "a" * 300,
        "b" + "a" * 70_000,
    ]
    texts += [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "é" * 40 + "z" * 45,
        "ũ" + "é" * 40 + "è",
    ]
    texts += [passage[:40], passage[40:80], "中文" * 30, "両" + "文中" * 30 + "斈"]
    texts += [duplicate_text] * 80 + [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(80)
    ]
    ids = rng.sample(range(-100, 1_000), len(texts))
    shared_text = random_text(rng, 30)
    duplicate_id_rows = [
        (2**62, shared_text),
        (2**62, shared_text),
        (2**62, f"{shared_text} {passage}"),
    ]
    return [*zip(ids, texts), *duplicate_id_rows, (None, duplicate_text), (None, None)]


@settings(deadline=None, database=None)
@given(st.text("a\x00\xff", max_size=200), st.integers(1, 30))
def test_radix_sort_orders_and_groups_only_repeated_windows(text, depth):
    data = text.encode()
    positions = np.arange(max(len(data) - depth + 1, 0))
    repeated_positions, is_group_start = repeated_windows(
        TextBatch(pa.array([text])), positions, depth
    )
    counts = Counter(data[start : start + depth] for start in positions)
    windows = [data[start : start + depth] for start in repeated_positions]
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert list(is_group_start) == [a != b for a, b in zip(windows, [None, *windows])]


@pytest.mark.parametrize("window", [1, 7, 50, 128])
def test_find_repeats_handles_edge_cases_and_hot_passages(spark, window):
    rows = edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "repeats", "spans")
    actual = records(find_repeats(docs, window, bucket_bytes=40_000))
    assert Counter(
        (row["doc_id"], row["text"], *(tuple(span.values()) for span in row["repeats"]))
        for row in actual
    ) == Counter(
        (*row, *spans) for row, spans in zip(rows, repeated_spans(rows, window))
    )
    assert {row["spans"] for row in actual} == {"extra"}


def test_two_stage_shuffle_finds_same_spans_after_task_retries(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_MAX_DIRECT_BUCKETS", 4)
    monkeypatch.setattr(parcels, "_REPACKED_BYTES", 20_000)
    rows = edge_case_rows()
    actual = records(
        find_repeats(
            fail_first_task_attempts(documents(spark, rows)), bucket_bytes=15_000
        )
    )
    assert Counter(
        (row["doc_id"], row["text"], *(tuple(span.values()) for span in row["repeats"]))
        for row in actual
    ) == Counter((*row, *spans) for row, spans in zip(rows, repeated_spans(rows, 50)))


def test_shuffle_records_stay_batched_for_any_bucket_count():
    routing_keys = np.random.default_rng(2).integers(
        2**64, size=500_000, dtype=np.uint64
    )
    shuffle_records = parcels.to_structured_array(
        np.dtype([("doc_id", "i8")]), doc_id=np.arange(len(routing_keys))
    )
    for num_buckets in (8, 8_000, 9_000, 8_000_000):
        assert (
            len(
                parcels.RecordShuffler.to(num_buckets, shuffle_records.dtype).pack(
                    routing_keys, shuffle_records
                )
            )
            < len(shuffle_records) / 50
        )


def test_remove_repeats_preserves_character_boundaries_and_other_columns(spark):
    rows = edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "repeats")
    deduplicated_df = remove_repeats(docs)
    expected = Counter()
    for (doc_id, text), spans in zip(rows, repeated_spans(rows, 50)):
        remaining_text = "".join(
            gap.decode(errors="ignore") for gap in gaps(text, spans)
        )
        if remaining_text or not spans:
            expected[doc_id, remaining_text if spans else text, "extra"] += 1
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df.select("doc_id", "text", "repeats")) == expected


def test_hot_passage_does_not_skew_buckets(spark):
    rng = Random(3)
    texts = [
        f"{random_text(rng, 8)} exactly the same words {random_text(rng, 8)}"
        for _ in range(2_000)
    ]
    search = repeats._plan_search(documents(spark, enumerate(texts)), 50, 5_000)
    zeros = np.zeros(len(texts), np.int64)
    passages = {
        "doc_id": np.arange(len(texts)),
        "version": zeros,
        "start": zeros,
        "text": texts,
    }
    bytes_per_bucket = Counter()
    for batch in search.send_bytes([pa.record_batch(passages)]):
        for row in batch.to_pylist():
            bytes_per_bucket[row["bucket"]] += len(row["payload"])
    assert len(search.hot_anchors) > 0
    assert (
        max(bytes_per_bucket.values())
        < 2 * bytes_per_bucket.total() / search.post.buckets
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_remove_repeats_leaves_empty_input_unchanged(spark, rows):
    assert row_multiset(remove_repeats(documents(spark, rows))) == Counter(rows)


def test_repeated_passages_matches_reference_on_input_dataset(spark, given_dir):
    rows = read_input_texts(given_dir)
    assert row_multiset(repeated_passages(spark, given_dir)) == Counter(
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(b"".join(gaps(text, spans))).hexdigest(),
        )
        for (doc_id, text), spans in zip(rows, repeated_spans(rows, 50))
    )
