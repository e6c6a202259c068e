"""Word, symbol and repetition counts used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tripline.llm.arrays import (
    lengths_to_offsets,
    in_duplicate_run,
    merge_spans,
    lengths_to_segment_ids,
    run_start_mask,
    mix64,
    window_hashes,
)
from tripline.llm.texts import (
    NOT_SPACE,
    TextBatch,
    WordSpans,
    make_batched_udf,
    byte_class,
    word_windows,
)

REPEAT_WORDS = 8
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")


def _line_counts(texts: TextBatch, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(texts.octets == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    line_counts = texts.count(starts)
    text_ids = lengths_to_segment_ids(line_counts)
    _, first_indices = np.unique(
        texts.hashes(starts, ends) + mix64(text_ids), return_index=True
    )
    return line_counts, line_counts - np.bincount(
        text_ids[first_indices], minlength=len(texts)
    )


def _count_repeated_words(texts: TextBatch, words: WordSpans) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    window_starts, text_ids = word_windows(words.counts, REPEAT_WORDS)
    keys = window_hashes(texts.hashes(words.starts, words.ends), REPEAT_WORDS)[
        window_starts
    ]
    keys += mix64(np.arange(len(texts)))[text_ids]
    order = np.argsort(keys)
    repeat_starts = window_starts[order[in_duplicate_run(run_start_mask(keys[order]))]]
    # Pad each text by one position so spans from adjacent texts do not merge.
    text_starts = lengths_to_offsets(words.counts)
    repeat_starts += np.searchsorted(text_starts, repeat_starts, "right") - 1
    starts, ends = merge_spans(repeat_starts, repeat_starts + REPEAT_WORDS)
    text_ids = (
        np.searchsorted(text_starts + np.arange(len(text_starts)), starts, "right") - 1
    )
    return np.bincount(text_ids, ends - starts, len(texts))


def _compute_statistics(column: pa.Array) -> dict:
    texts = TextBatch(column)
    words = texts.words(texts.marks(NOT_SPACE))
    word_bytes = np.diff(
        lengths_to_offsets(words.ends - words.starts)[lengths_to_offsets(words.counts)]
    )
    line_counts, duplicate_line_counts = _line_counts(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes
        - texts.count(np.flatnonzero(texts.marks(_CONTINUATION))),
        "n_symbols": texts.count(np.flatnonzero(texts.marks(_SYMBOL))),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": line_counts,
    }


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or blank text.

    - `n_words`: words delimited by ASCII whitespace, and `word_chars`: their total code points;
    - `n_symbols`: characters in `#*$%&|<>`;
    - `n_lines`: non-blank lines, and `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words in any repeated 8-gram, including its first occurrence.

    Lines and n-grams are compared by 64-bit hash.
    """
    return make_batched_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(text)
