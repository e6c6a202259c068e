"""Detect benchmark contamination in training documents using one FM-index per corpus shard.

Each task indexes a few megabytes of its partition at a time, searches that index for all benchmark
n-grams, and merges the matches into spans. Documents are never shuffled, which avoids skew. The
benchmark is split into blocks of bounded size and sent to the tasks, and each index is reused for
several blocks. Suffix sorting dominates the cost, so the index is built over the benchmark
vocabulary and omits words that cannot be part of a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    merge_spans,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    to_struct_array,
)
from tripline.llm.columns import temp_column_name, with_struct_fields
from tripline.llm.fm_index import END_SYMBOL, FMIndex
from tripline.llm.spans import SPANS_SCHEMA, remaining_text
from tripline.llm.texts import (
    NOT_ASCII_PUNCTUATION,
    TextBatch,
    WordSpans,
    make_batched_udf,
)
from tripline.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_SHARD_BYTES = 2 << 20
_BLOCK_BYTES = 8 << 20
_BLOCKS_PER_PASS = 8
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
)


def _tokenize_words(column: pa.Array) -> tuple[TextBatch, WordSpans, pa.Array]:
    """Tokenize a column and return the text batch, the word spans and each word's bytes."""
    texts = TextBatch(column, lower_ascii=True)
    words = texts.words(texts.marks(NOT_ASCII_PUNCTUATION))
    return texts, words, texts.cut(words.starts, words.ends)


def _known_word_runs(
    in_vocab: np.ndarray, word_counts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each text's runs of at least `min_length` known words."""
    is_run_start = run_start_mask(in_vocab)
    is_run_start[lengths_to_offsets(word_counts)[:-1][word_counts > 0]] = True
    starts, lengths = run_starts_and_lengths(is_run_start)
    valid_runs = np.flatnonzero(in_vocab[starts] & (lengths >= min_length))
    return starts[valid_runs], lengths[valid_runs]


class _ShardIndex:
    """A shard of documents with an FM-index over the word runs that could contain a match.

    A match cannot contain a word outside the benchmark vocabulary, so such a word ends a run just
    like a document boundary. `symbols` maps each benchmark word to its symbol in the index, or to
    `END_SYMBOL` if it is not indexed.
    """

    def __init__(self, column: pa.Array, benchmark: _Benchmark):
        self.texts, self.words, tokens = _tokenize_words(column)
        token_ids = pc.index_in(tokens, benchmark.vocabulary).fill_null(-1).to_numpy()
        del tokens
        self._firsts, lengths = _known_word_runs(
            token_ids >= 0, self.words.counts, benchmark.shortest
        )
        self._offsets = lengths_to_offsets(lengths + 1)
        token_ids = token_ids[concat_ranges(self._firsts, lengths)]
        is_present = np.bincount(token_ids, minlength=len(benchmark.vocabulary)) > 0
        self.symbols = np.where(
            is_present, np.cumsum(is_present, dtype=np.int32), END_SYMBOL
        )
        self.index = FMIndex(
            np.insert(self.symbols[token_ids], np.cumsum(lengths), END_SYMBOL)
        )

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map FM-index rows to the document index and word index where each suffix starts."""
        positions = self.index.locate(rows)
        run_indices = np.searchsorted(self._offsets, positions, "right") - 1
        positions += (self._firsts - self._offsets[:-1])[run_indices]
        return (
            self.texts.owners(self.words.starts[self._firsts])[run_indices],
            positions,
        )


class _BenchmarkBlock:
    """A block of benchmark items, stored as item IDs, token IDs and per-item word counts."""

    def __init__(
        self,
        item_ids: pa.Array,
        token_ids: np.ndarray,
        word_counts: np.ndarray,
        window: int,
    ):
        self._item_ids = item_ids
        self._words = token_ids
        self._counts = word_counts
        self._window = window

    def _possible_windows(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, end and length of each n-gram whose words are all indexed."""
        lengths = np.minimum(self._counts, self._window)
        ngram_counts = np.where(lengths > 0, self._counts - lengths + 1, 0)
        item_indices = lengths_to_segment_ids(ngram_counts)
        ends = concat_ranges(
            lengths_to_offsets(self._counts)[:-1] + lengths, ngram_counts
        )
        unknown_cumsum = lengths_to_offsets(symbols == END_SYMBOL)
        is_candidate = (
            unknown_cumsum[ends] == unknown_cumsum[ends - lengths[item_indices]]
        )
        return (
            item_indices[is_candidate],
            ends[is_candidate],
            lengths[item_indices[is_candidate]],
        )

    def occurrences(
        self, shard: _ShardIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return the matched byte spans' starts and ends, and (document index, item ID) pairs."""
        symbols = shard.symbols[self._words]
        item_indices, ends, lengths = self._possible_windows(symbols)
        low, high = shard.index.search(symbols, ends, lengths)

        # Identical n-grams from different items share index rows, so locate each only once.
        matches = np.flatnonzero(low < high)
        ngram_keys = (low[matches] << 32) + lengths[matches]
        matches = matches[np.argsort(ngram_keys)]
        _, group_sizes = np.unique(ngram_keys, return_counts=True)
        group_starts = lengths_to_offsets(group_sizes)[:-1]
        hit_counts = (high - low)[matches[group_starts]]
        doc_indices, first_word = shard.locate(
            concat_ranges(low[matches[group_starts]], hit_counts)
        )
        ngram_ids = lengths_to_segment_ids(hit_counts)
        last_word = first_word + lengths[matches[group_starts]][ngram_ids] - 1
        spans = merge_spans(shard.words.starts[first_word], shard.words.ends[last_word])

        doc_indices, ngram_ids = np.divmod(
            np.unique((doc_indices << 32) + ngram_ids), 1 << 32
        )
        item_indices = item_indices[
            matches[concat_ranges(group_starts[ngram_ids], group_sizes[ngram_ids])]
        ]
        doc_indices, item_indices = np.divmod(
            np.unique(
                (np.repeat(doc_indices, group_sizes[ngram_ids]) << 32) + item_indices
            ),
            1 << 32,
        )
        return *spans, doc_indices, self._item_ids.take(item_indices)


class _Benchmark:
    """The `blocks` for one pass, their shared `vocabulary` and their `shortest` n-gram length."""

    def __init__(self, blocks: Iterable[pa.Table], window: int):
        self.blocks: list[_BenchmarkBlock] = []
        self.vocabulary = pa.array([], pa.large_binary())
        self.shortest = window
        for items in blocks:
            self._add(items, window)

    def _add(self, items: pa.Table, window: int) -> None:
        _, words, tokens = _tokenize_words(items["text"].combine_chunks())
        # Token IDs follow first-occurrence order, so the IDs in earlier blocks stay valid.
        self.vocabulary = pc.unique(pa.chunked_array([self.vocabulary, tokens]))
        token_ids = pc.index_in(tokens, self.vocabulary).to_numpy()
        item_ids = items["item_id"].combine_chunks()
        self.blocks.append(_BenchmarkBlock(item_ids, token_ids, words.counts, window))
        self.shortest = words.counts.min(initial=self.shortest, where=words.counts > 0)


def _search_shard(
    benchmark: _Benchmark, column: pa.Array, earlier_spans: pa.Array
) -> dict:
    """Index a shard once and merge the matches of every block with spans from earlier passes."""
    shard = _ShardIndex(column, benchmark)
    texts = shard.texts
    words = shard.words
    flat_spans = earlier_spans.flatten()
    starts, ends, item_doc_indices, item_ids = zip(
        *(block.occurrences(shard) for block in benchmark.blocks)
    )
    doc_offsets = np.repeat(texts.starts, earlier_spans.value_lengths().to_numpy())
    starts, ends = merge_spans(
        np.concatenate([*starts, doc_offsets + flat_spans.field("start").to_numpy()]),
        np.concatenate([*ends, doc_offsets + flat_spans.field("end").to_numpy()]),
    )
    span_doc_indices = texts.owners(starts)
    item_doc_indices = np.concatenate(item_doc_indices)
    words_per_span = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    spans = to_struct_array(
        start=starts - texts.starts[span_doc_indices],
        end=ends - texts.starts[span_doc_indices],
    )
    item_ids = pa.concat_arrays(item_ids).take(np.argsort(item_doc_indices))
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(span_doc_indices, words_per_span, len(texts)),
        "hit_spans": to_list_array(spans, texts.count(starts)),
        "item_ids": to_list_array(
            item_ids, np.bincount(item_doc_indices, minlength=len(texts))
        ),
    }


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark items into blocks with a target size of `block_bytes`."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
    n_blocks = max(
        ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes), 1
    )
    if n_blocks > 1:
        items_df = materialize(items_df.distinct())
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return [items_df.where(block_id == i) for i in range(n_blocks)]


def _search(
    docs_df: DataFrame, blocks: Sequence[DataFrame], name: str, window: int
) -> DataFrame:
    """Add a `_FINDINGS_SCHEMA` struct as column `name`. Each pass frees the previous one's data."""
    if window < 1:
        raise ValueError(f"the window must be at least one word, got {window}")
    spans = F.array().cast(SPANS_SCHEMA)
    item_ids = F.array().cast("array<string>")
    if remaining_blocks := blocks[_BLOCKS_PER_PASS:]:
        with scratch_scope(docs_df.sparkSession) as keep:
            docs_df = keep(_search(docs_df, remaining_blocks, name, window))
        spans = F.col(name).hit_spans
        item_ids = F.col(name).item_ids
    benchmark = _Benchmark(
        (block.toArrow() for block in blocks[:_BLOCKS_PER_PASS]), window
    )
    search_udf = make_batched_udf(
        partial(_search_shard, benchmark), _FINDINGS_SCHEMA, _SHARD_BYTES
    )
    temp_name = temp_column_name()
    all_ids = F.array_sort(
        F.array_compact(F.array_union(F.col(temp_name).item_ids, item_ids))
    )
    return (
        docs_df.withColumn(temp_name, search_udf("text", spans))
        .withColumn(name, F.col(temp_name).withField("item_ids", all_ids))
        .drop(temp_name)
    )


def _is_contaminated(findings: Column, min_hit_percent: int) -> Column:
    return (findings.n_hit > 0) & (
        100 * findings.n_hit >= min_hit_percent * findings.n_words
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark overlap, using n-grams of `window` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    non-empty item shorter than `window` counts as one n-gram. Adds or replaces these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `hit_spans`: the byte spans of the matches, with overlaps merged;
    - `item_ids`: the distinct IDs of the matched items, as sorted strings;
    - `contaminated`: true if there are matches covering at least `min_hit_percent` of the words;
    - `clean_text`: the text with the matched spans removed.

    Each row is evaluated independently on its full text, regardless of its ID or any duplicates.
    A null text has no words. Items with a null ID still match but are omitted from `item_ids`, and
    an empty benchmark matches nothing. A benchmark larger than eight times `block_bytes` requires
    multiple passes over the documents but gives the same result.
    """
    temp_name = temp_column_name()
    findings = F.col(temp_name)
    flagged_findings = findings.withField(
        "contaminated", _is_contaminated(findings, min_hit_percent)
    )
    output_struct = flagged_findings.withField(
        "clean_text", remaining_text(F.col("text"), findings.hit_spans)
    )
    findings_df = _search(
        docs_df, _partition_benchmark(benchmark, block_bytes), temp_name, window
    )
    return with_struct_fields(findings_df, output_struct).drop(temp_name)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    temp_name = temp_column_name()
    findings_df = _search(
        docs_df, _partition_benchmark(benchmark, _BLOCK_BYTES), temp_name, window
    )
    return findings_df.where(~_is_contaminated(F.col(temp_name), min_hit_percent)).drop(
        temp_name
    )
