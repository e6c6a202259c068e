"""Tests for fuzzy matching against a reference edit distance, and for scoring unseen texts.

The insults are synthetic test data.
"""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tripline.llm.abuse import misspelling_distances, nearest_terms
from tripline.llm.lexicon import NO_MATCH, Trie, allowed_edits
from tripline.llm.queries import toxicity_scores
from tripline.llm.toxicity import ToxicityModel

LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def predict_by_text(spark, model: ToxicityModel, texts) -> dict:
    scored_df = model.score(documents(spark, enumerate(texts)))
    return dict(row_multiset(scored_df.select("text", "predicted")).keys())


@pytest.fixture(scope="module")
def listed(spark):
    """Return a lexicon-only model, fitted without labeled data."""
    empty_training_data = documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    return ToxicityModel.fit(
        *empty_training_data, terms=["Nitwit", "dunderhead", "oaf", "tölpel"]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=40),
    st.lists(st.text("abéx", min_size=3, max_size=11), max_size=40),
    st.sampled_from(["", "ababa", "b" * 18]),
)
def test_automata_find_nearest_inexact_match(terms, words, prefix):
    terms, words = [prefix + term for term in terms], [
        prefix + word for word in words + terms
    ]
    expected = []
    for word in words:
        pairs = [
            (edit_distance(word, term), min(len(word), len(term))) for term in terms
        ]
        match_distances = [
            distance
            for distance, length in pairs
            if 0 < distance <= allowed_edits(length)
        ]
        expected.append(min(match_distances, default=NO_MATCH))
    assert (
        list(misspelling_distances(Trie(terms), pa.array(words, pa.string())))
        == expected
    )


def test_nearest_terms_returns_first_term_on_tie():
    trie = Trie(["twit", "nitwit", "twat"])
    words = pa.array(["twot", "twitt", "nitwid", "kind"])
    assert list(zip(*nearest_terms(trie, words))) == [
        (1, 1),
        (1, 2),
        (1, 0),
        (NO_MATCH, 0),
    ]


def test_flags_misspellings_and_ignores_quotations(spark, listed):
    expected = {
        "What a nitwit.": 1,
        "What a nittwit.": 1,
        "What a N1TW1T!": 1,
        "What a n*twit—really": 1,
        "So ein TÖLPEL": 1,
        "You dundrhed, you dunderhaed": 1,
        'A "fine" nitwit, a "fine" one': 1,
        "I said you nitwit": 1,
        'They wrote "what a nitwit" on the wall.': 0,
        "The word “nitwit” is rude.": 0,
        "> what a nitwit\nPlease be kind.": 0,
        "An oak, a loaf and a knitting kit.": 0,
    }
    assert predict_by_text(spark, listed, expected) == expected


def test_scoring_and_filtering_handle_edge_cases(spark, listed):
    long_text = f"{random_text(Random(1), 700_000, 'abc')}{' you nitwit' * 20}"
    rows = [(n % 5 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (1, long_text)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "predicted")
    actual = records(listed.score(docs))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(
        0 < row["score"] < 1 and row["predicted"] == (row["text"] == long_text)
        for row in actual
    )
    assert row_multiset(listed.drop_toxic(docs)) == row_multiset(
        docs.where("coalesce(length(text), 0) < 999")
    )
    assert listed.score(docs.limit(0)).isEmpty()


def test_learns_toxic_terms_and_benign_near_matches(spark):
    rng = Random(10)

    def make_text(word: str) -> str:
        return f"{random_text(rng, 30)} {word} {random_text(rng, 30)} {word}"

    words = ["blockhead", "numbskull", "jerk{}", "lockhead", *["plain"] * 6]
    rows = [
        (doc_id, make_text(words[doc_id % 10].format(random_text(rng, 1))))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 10 < 3)) for doc_id in range(302)]
    docs = documents(spark, [*rows, rows[0], (300, None), (None, "no id")])
    labels = documents(spark, [*labels, (0, 0), (5, None), (None, 1)], LABELS_SCHEMA)
    model = ToxicityModel.fit(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels, "text"),
    )
    expected = {
        "blockhead": 1,
        "blokhead": 1,
        "numskull": 1,
        "jerkface": 1,
        "lockhead": 0,
    }
    expected |= {"plain": 0, 'the word "blockhead"': 0}
    expected = {make_text(word): label for word, label in expected.items()}
    assert predict_by_text(spark, model, expected) == expected


def test_rare_benign_near_matches_do_not_suppress_misspellings_of_other_terms(spark):
    rng = Random(11)

    def make_text(word: str) -> str:
        return f"{random_text(rng, 30)} {word} {random_text(rng, 30)} {word}"

    benign_words = [
        template.format(x)
        for template in ("{}olt", "d{}lt", "do{}t")
        for x in "bcfghjkmnpqrsvwxz"
    ]
    words = ["dolt", "numbskull"] * 30 + benign_words + ["plain"] * 150
    docs = documents(spark, enumerate(map(make_text, words)))
    labels = documents(
        spark, [(n, int(n < 60)) for n in range(len(words))], LABELS_SCHEMA
    )
    expected = {"dolt": 1, "doly": 0, "numbskull": 1, "numskull": 1, "plain": 0}
    expected = {make_text(word): label for word, label in expected.items()}
    assert predict_by_text(spark, ToxicityModel.fit(docs, labels), expected) == expected


def test_held_out_accuracy_on_input_dataset(spark, large_dir):
    scores_by_id = index_by_id(toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores_by_id.items()
    )
    confusion_matrix = Counter(
        (label["toxic"], scores_by_id[label["doc_id"]]["predicted"])
        for label in read_input_rows(large_dir, "labels")
        if scores_by_id[label["doc_id"]]["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 10 * (confusion_matrix[0, 1] + confusion_matrix[1, 0])
        and confusion_matrix[1, 1] > 50
    )
