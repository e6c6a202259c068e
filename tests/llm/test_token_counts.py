"""Tests for token counts against the tokenizer libraries run on unsplit texts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_physical_plan
from tripline.llm.queries import TOKENIZER, document_tokens
from tripline.llm.sentence_pieces import WordSplitter
from tripline.llm.token_counts import count_tokens, load_splitter

TOKENIZER_FILES = [TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]


def tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_token_counts(name: str, texts) -> list[int]:
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return [len(processor.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitter_matches_reference_on_random_unicode_and_special_tokens(name):
    rng = Random(9)
    parts = [
        *map(chr, range(0x180)),
        *"\u0301\u0308\u2003\u2028\u3000\ufeffΣςᄀ\u1161中😀٣Å",
    ]
    parts += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "</w>",
        " ",
    ] * 20
    parts += ["<s>", "</s>", "\u2581", "   "] * 5
    random_texts = ["".join(rng.choices(parts, k=n % 30)) for n in range(4_000)]
    splitter = load_splitter(tokenizer_path(name))
    for texts in (random_texts, [None], ["中"], ["a"]):
        column = pa.array(texts, pa.string())
        pre_tokens, doc_indices, pre_token_indices, frequencies = splitter.frequencies(
            column
        )
        piece_counts = splitter.count_pieces(pre_tokens).to_numpy()[pre_token_indices]
        counts = np.bincount(doc_indices, frequencies * piece_counts, len(texts))
        assert list(counts) == reference_token_counts(name, texts)


def test_rejects_model_with_multiword_piece():
    # An extra synthetic piece, encoded in the model's protobuf wire format.
    piece = b"\n\x07\n\x05" + "a\u2581b".encode()
    with pytest.raises(ValueError, match="end of a word"):
        WordSplitter(Path(tokenizer_path(TOKENIZER_FILES[2])).read_bytes() + piece)


@pytest.mark.parametrize(
    "name, common", [(TOKENIZER_FILES[0], 0), *zip(TOKENIZER_FILES, [30, 1_000, 30])]
)
def test_count_tokens_handles_edge_cases_for_any_join_split(spark, name, common):
    rng = Random(10)
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b", "x" * 3_000, random_text(rng, 50_000)]
    texts += [f"the {random_text(rng, 20)} the" for _ in range(100)]
    rows = [(index % 50 or None, text) for index, text in enumerate(texts)] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "tokens", "rest"
    )
    assert row_multiset(count_tokens(docs, tokenizer_path(name), common)) == Counter(
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, reference_token_counts(name, texts) * 2)
    )


def test_long_pre_token_in_every_document_is_salted(spark):
    texts = [f"page {index} {'=' * 72}" for index in range(300)]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), tokenizer_path(TOKENIZER)
    )
    assert row_multiset(counts_df.drop("n_bytes")) == Counter(
        enumerate(reference_token_counts(TOKENIZER, texts))
    )
    assert "_salt" in get_physical_plan(counts_df)


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), tokenizer_path(TOKENIZER)).isEmpty()


def test_document_tokens_matches_reference_on_input_dataset(spark, given_dir):
    ids, texts = zip(*read_input_texts(given_dir))
    assert row_multiset(document_tokens(spark, given_dir)) == Counter(
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(
            ids, texts, reference_token_counts(TOKENIZER, texts)
        )
    )
