"""Test the byte-level CNN's gradients and its language identification accuracy on held-out text."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    read_input_rows,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tripline.llm.byte_cnn import WINDOW_BYTES, ByteCNN
from tripline.llm.language import LanguageModel
from tripline.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"


def random_sentence(rng: Random, language: str, num_words: int) -> str:
    """Generate text in one of two synthetic languages that differ only in letter order."""
    syllables = {"up": ["abc", "def", "ghé"], "down": ["cba", "fed", "éhg"]}[language]
    return random_text(rng, num_words, syllables)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    rows = [
        (random_sentence(rng, lang, 20), lang) for lang in ["up"] * 300 + ["down"] * 20
    ]
    rows += [(None, "up"), ("no language", None), ("123", "digits")]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, rows, LABELLED_SCHEMA), "draw"), 50
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    network = ByteCNN(*(x.astype(float) for x in ByteCNN.untrained(3, rng)))
    windows = rng.integers(0, 257, (6, WINDOW_BYTES))
    classes = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.predict(windows)[np.arange(6), classes]).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    rng = Random(9)
    expected = {
        random_sentence(rng, lang, n): lang
        for lang in ("up", "down")
        for n in (2, 9, 100)
    }
    expected[
        f"{random_sentence(rng, 'up', 30_000)} {random_sentence(rng, 'down', 70_000)}"
    ] = "down"
    rows = [
        (n % 5 or None, text)
        for n, text in enumerate([*expected, *EDGE_CASE_TEXTS, "12 ... 34"])
    ] * 2
    predictions = records(
        model.identify(
            with_conflicting_columns(documents(spark, rows), "score", "lang")
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in predictions) == Counter(rows)
    for row in predictions:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["lang_pred"] in expected.get(row["text"], "up down").split()
            assert 0.5 <= row["score"] <= 1
    longest = max(predictions, key=lambda row: len(row["text"] or ""))
    assert longest["score"] == pytest.approx(0.7, abs=0.02)


def test_handles_empty_inputs(spark, model):
    assert model.identify(documents(spark, [])).isEmpty()
    untrained_model = LanguageModel.fit(documents(spark, [], LABELLED_SCHEMA))
    assert row_multiset(untrained_model.identify(documents(spark, [(1, "abc")]))) == {
        (1, "abc", "und", 0): 1
    }


def test_held_out_accuracy_on_generated_data(spark, given_dir):
    predictions = index_by_id(document_languages(spark, given_dir))
    is_correct = []
    for doc in read_input_rows(given_dir, "documents"):
        row = predictions[doc["doc_id"]]
        assert row["held_out"] == (crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        if row["held_out"] and row["lang_pred"] != "und":
            is_correct.append(row["lang_pred"] == doc["lang"])
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
