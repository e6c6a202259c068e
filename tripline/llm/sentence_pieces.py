"""Pre-tokenization for SentencePiece models, which have no built-in pre-tokenizer.

If no piece in a model has a space after a non-space character, no piece can cross a word boundary.
A word with its leading spaces is then tokenized the same way regardless of context.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tripline.llm.arrays import lengths_to_segment_ids
from tripline.llm.pre_tokens import count_parts_by_segment

# SentencePiece's whitespace marker in normalized text and pieces.
_SPACE = "\u2581"
_PRE_TOKEN = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
# Appending this to a model's protobuf overrides its normalizer: no character map, no dummy
# prefix space, and no whitespace collapsing.
_NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


class WordSplitter:
    """Splits text and counts tokens to match the `sentencepiece` library for the given model.

    Control strings such as `<s>` are treated as plain text, which is the library's default.
    """

    def __init__(self, model: bytes):
        self._model = model
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        if _SPACE not in pieces or not all(map(_PRE_TOKEN.fullmatch, pieces)):
            raise ValueError(
                "models whose pieces can cross the end of a word are not supported"
            )

    def __getstate__(self) -> dict:
        return {"_model": self._model}

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _NO_NORMALIZER)

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token."""
        pieces = map(self._verbatim.encode, pre_tokens.to_pylist())
        return pa.array(list(map(len, pieces)), pa.int32())

    def frequencies(
        self, column: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct pre-tokens and parallel arrays of text id, pre-token id and frequency."""
        texts = map(self._library.normalize, column.fill_null("").to_pylist())
        pre_tokens = pa.array(
            list(map(_PRE_TOKEN.findall, texts)), pa.list_(pa.string())
        )
        return count_parts_by_segment(
            pre_tokens.flatten(),
            lengths_to_segment_ids(pre_tokens.value_lengths().to_numpy()),
        )
