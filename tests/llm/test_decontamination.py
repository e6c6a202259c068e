"""Test benchmark contamination detection against a brute-force n-gram scan."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_physical_plan
from tripline.llm import decontamination
from tripline.llm.decontamination import drop_contaminated, find_contamination
from tripline.llm.fm_index import END_SYMBOL, FMIndex
from tripline.llm.queries import benchmark_overlap

ITEMS_SCHEMA = "item_id bigint, text string"


def search_one_shard(texts, items, window=13):
    """Search `texts` as a single shard, with one benchmark item per block."""
    item_schema = pa.schema({"item_id": pa.string(), "text": pa.string()})
    blocks = (
        pa.table([[str(item_id)], [text]], schema=item_schema)
        for item_id, text in items
    )
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return decontamination._search_shard(
        decontamination._Benchmark(blocks, window),
        pa.array(texts, pa.string()),
        pa.array([[]] * len(texts), spans_type),
    )


def sample_texts(alphabet):
    """Return a strategy for lists of texts of one-letter words, including empty and null texts."""
    text_strategy = st.lists(st.sampled_from(alphabet), max_size=20).map(" ".join)
    return st.lists(st.none() | text_strategy, min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=90), min_size=1, max_size=5),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(texts, phrase):
    symbols = [symbol for text in [*texts, [1, 2, 3]] for symbol in (*text, END_SYMBOL)]
    index = FMIndex(np.array(symbols), sample_every=5)
    size = np.array([len(phrase)])
    (low,), (high,) = index.search(np.array(phrase), size, size)
    expected = [
        k for k in range(len(symbols)) if symbols[k : k + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_indexes_only_words_in_candidate_windows(monkeypatch):
    index_sizes = []

    def fm_index_spy(symbols):
        index_sizes.append(len(symbols))
        return FMIndex(symbols)

    monkeypatch.setattr(decontamination, "FMIndex", fm_index_spy)
    texts = ["x a b y " * 500, None, "a b", "c d", "", "x c b a y b c d"]
    result = search_one_shard(texts, [(1, "a b c d"), (2, None)], window=3)
    assert result["n_words"].tolist() == [2_000, 0, 2, 2, 0, 8]
    assert result["hit_spans"].to_pylist() == [[]] * 5 + [[{"start": 10, "end": 15}]]
    assert index_sizes == [8]


@settings(deadline=None, database=None, max_examples=300)
@given(sample_texts("abcx"), sample_texts("abcd"), st.integers(1, 4))
def test_candidate_pruning_preserves_all_matches(texts, items, window):
    result = search_one_shard(texts, enumerate(items), window)
    for text, n_hit, item_ids in zip(
        texts, result["n_hit"], result["item_ids"].to_pylist()
    ):
        words = (text or "").split()
        hit_positions = set()
        expected_ids = set()
        for item_id, item in enumerate((item or "").split() for item in items):
            size = min(window, len(item))
            ngrams = (
                [item[k : k + size] for k in range(len(item) - size + 1)]
                if item
                else []
            )
            for start in range(len(words)):
                if words[start : start + size] in ngrams:
                    hit_positions.update(range(start, start + size))
                    expected_ids.add(str(item_id))
        assert (n_hit, set(item_ids)) == (len(hit_positions), expected_ids)


@pytest.mark.parametrize("block_bytes", [60, 300, 1 << 20])
def test_matches_brute_force_on_edge_cases(spark, block_bytes):
    rng = Random(4)
    first = random_text(rng, 30).split()
    second = random_text(rng, 13).split()
    items = [
        (10, " ".join(first)),
        (9, " ".join(first[5:25])),
        (2, "-".join(second).upper()),
    ]
    items += [
        (3, "One, two!"),
        (3, "nul"),
        (4, None),
        (5, "..."),
        (None, "12345"),
        (6, "xx " * 20),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(first[:12]),
        " ".join(first[12:]),
        "xx " * 5_000,
        "one",
        "two",
    ]
    texts += [
        f"{random_text(rng, padding)} {', '.join(first[3:16])}"
        for padding in (0, 247, 248)
    ]
    texts += [
        " ".join(second * 2 + first),
        f"{random_text(rng, 400_000)} {' '.join(first)}",
    ]
    rows = [*enumerate(texts), (None, texts[11]), (11, texts[11]), (11, "other")]
    docs = with_conflicting_columns(documents(spark, rows), "n_hit", "item_id")
    benchmark_df = with_conflicting_columns(
        documents(spark, items * 2, ITEMS_SCHEMA), "doc_id"
    )
    actual = records(find_contamination(docs, benchmark_df, block_bytes=block_bytes))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in actual
    ] == contamination([row["text"] for row in actual], items)


def test_merges_overlapping_matches_into_one_span(spark):
    docs = documents(spark, [(1, "Ünder a, b c d; then a b c!"), (2, "a b"), (3, None)])
    benchmark_df = documents(spark, [(1, "a b c d")], ITEMS_SCHEMA)
    result_df = find_contamination(docs, benchmark_df, window=3)
    assert row_multiset(
        result_df.selectExpr("size(hit_spans)", "clean_text")
    ) == Counter([(2, "Ünder ; then !"), (0, "a b"), (0, None)])
    clean_df = drop_contaminated(
        with_conflicting_columns(docs, "contaminated"), benchmark_df, window=3
    )
    assert row_multiset(clean_df) == row_multiset(
        with_conflicting_columns(docs, "contaminated").where("doc_id > 1")
    )


def test_searches_multiple_blocks_in_one_pass(spark):
    docs = documents(spark, [(1, "b 3 and b 0"), (2, "b 9"), (3, "b 1")])
    benchmark_df = documents(
        spark, [(item_id, f"b {item_id}") for item_id in range(6)], ITEMS_SCHEMA
    )
    result_df = find_contamination(docs, benchmark_df, block_bytes=13)
    assert "FileScan" not in get_physical_plan(result_df)
    item_ids_df = result_df.selectExpr("doc_id", "array_join(item_ids, ',')")
    assert row_multiset(item_ids_df) == Counter([(1, "0,3"), (2, ""), (3, "1")])


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark_df = documents(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert row_multiset(drop_contaminated(docs, benchmark_df.limit(0))) == row_multiset(
        docs
    )
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_matches_brute_force_on_generated_data_without_shuffle(spark, given_dir):
    ids, texts = zip(*read_input_texts(given_dir))
    expected = contamination(texts, read_input_texts(given_dir, "benchmark"))
    result_df = benchmark_overlap(spark, given_dir)
    assert row_multiset(result_df) == Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, contaminated) in zip(ids, expected)
    )
    assert any(
        contaminated for *_, contaminated in expected
    ) and "Exchange" not in get_physical_plan(result_df)
