"""Pre-tokenization: split texts into pre-tokens, whose boundaries no subword token crosses."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tripline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tripline.llm.texts import NOT_SPACE, TextBatch

# Pipeline of word-level tokenizers that lowercase and drop whitespace, as given in their JSON files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin-1 is composed, lowercased and classified identically in every Unicode version.
_PRINTABLE_LATIN1_PATTERN = r"^[\x21-\x7E\xA1-\xFF]*$"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))


def count_parts_by_segment(
    parts: pa.Array, segment_ids: np.ndarray, indices: np.ndarray | slice = slice(None)
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of the `parts` at `indices` within each segment.

    Returns all distinct parts, then parallel arrays of segment id, distinct-part index and count.
    """
    encoded = parts.dictionary_encode()
    pairs = (segment_ids << 32) + encoded.indices.to_numpy()[indices]
    pairs, frequencies = np.unique(pairs, return_counts=True)
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, frequencies


class PreTokenizer:
    """Splits text and counts tokens to match the `tokenizers` library for a JSON definition.

    A special token inside a text counts as one token, which is the library's default.
    """

    def __init__(self, definition: str):
        self._definition, self._loaded = definition, None
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        context_flags = ("single_word", "lstrip", "rstrip")
        if config["model"].get("dropout") or any(
            any(map(token.get, context_flags))
            or (token["normalized"] and config["normalizer"])
            for token in added_tokens
        ):
            raise ValueError(
                "dropout, and added tokens that depend on context, are not supported"
            )
        self._specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._any_special = "|".join(map(regex.escape, self._specials))
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splitters = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self._is_word_level = (
            normalizers == _WORD_NORMALIZERS and splitters == _WORD_SPLITTERS
        )

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_loaded": None}

    @property
    def _library(self) -> Tokenizer:
        self._loaded = self._loaded or Tokenizer.from_str(self._definition)
        return self._loaded

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the subword tokens in each pre-token. An empty string represents a special token."""
        tokenize = self._library.model.tokenize
        counts = [len(tokenize(text)) if text else 1 for text in pre_tokens.to_pylist()]
        return pa.array(counts, pa.int32())

    def frequencies(
        self, column: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct pre-tokens and parallel arrays of text index, pre-token index and count."""
        if not self._is_word_level:
            pre_tokens, counts = self._split_by_library(
                column.fill_null("").to_pylist()
            )
            return count_parts_by_segment(pre_tokens, lengths_to_segment_ids(counts))
        # Pre-tokens never span whitespace, so each distinct word is split only once.
        texts = TextBatch(column)
        words = texts.words(texts.marks(NOT_SPACE))
        encoded_words = texts.cut(words.starts, words.ends).dictionary_encode()
        pre_tokens, offsets, counts = self._split_words(
            encoded_words.dictionary.cast(pa.string())
        )
        word_ids = encoded_words.indices.to_numpy()
        text_ids = np.repeat(lengths_to_segment_ids(words.counts), counts[word_ids])
        return count_parts_by_segment(
            pre_tokens, text_ids, concat_ranges(offsets[word_ids], counts[word_ids])
        )

    def _split_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the flattened pre-tokens, with each word's start offset and pre-token count."""
        use_fast_path = pc.match_substring_regex(
            words, _PRINTABLE_LATIN1_PATTERN
        ).to_numpy(zero_copy_only=False)
        for special_token in self._specials:
            use_fast_path &= ~pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        fast_tokens, fast_counts = _split_latin1(words.filter(use_fast_path))
        fallback_tokens, fallback_counts = self._split_by_library(
            words.filter(~use_fast_path).to_pylist()
        )
        counts = np.concatenate([fast_counts, fallback_counts])
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_counts) + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return (
            pa.concat_arrays([fast_tokens, fallback_tokens]),
            lengths_to_offsets(counts)[indices],
            counts[indices],
        )

    def _split_by_library(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Split with `tokenizers` and return the flattened pre-tokens and the count per text."""
        pre_tokens = []
        for text in texts:
            normalizer = self._library.normalizer
            splitter = self._library.pre_tokenizer
            segments = (
                regex.split(self._any_special, text) if self._specials else [text]
            )
            pre_tokens.append([""] * (len(segments) - 1))
            for segment in filter(None, segments):
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                parts = (
                    splitter.pre_tokenize_str(normalized)
                    if splitter
                    else [(normalized, None)]
                )
                pre_tokens[-1].extend(part for part, _ in parts if part)
        list_array = pa.array(pre_tokens, pa.list_(pa.string()))
        return list_array.flatten(), list_array.value_lengths().to_numpy()


def _split_latin1(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply the word-level pipeline to Latin-1 words in bulk, at a tenth of the library's cost."""
    space, line_feed = (chr(_BYTE_TO_UNICODE[ord(char)]) for char in " \n")
    lines = TextBatch(words).raw.decode().lower()
    joined = " ".join(regex.findall(rf"{_WORD_PATTERN}|\n", lines)).encode()
    byte_level_text = (
        _BYTE_TO_UNICODE[np.frombuffer(joined, np.uint8)].tobytes().decode("utf-16-le")
    )
    parts = pc.split_pattern(pa.array([byte_level_text]), space).flatten()
    is_word_end = pc.equal(parts, line_feed).to_numpy(zero_copy_only=False)
    counts = np.diff(np.flatnonzero(is_word_end), prepend=-1) - 1
    return parts.filter(~is_word_end)[: counts.sum()], counts
