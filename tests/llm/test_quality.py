"""Test text statistics against brute force, and robust estimates against known distributions."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.brute_force import statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    read_input_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tripline.llm import robust_covariance
from tripline.llm.quality import evaluate_quality
from tripline.llm.queries import quality_outliers
from tripline.llm.robust_covariance import RobustCovariance, chi_square_quantile

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 5), (0.999, 10)]
    ]
    assert actual == pytest.approx([3.8415, 1.3863, 12.8325, 29.5883], abs=1e-4)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_estimate_is_robust_to_20_percent_outliers(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    # These are multivariate outliers: neither coordinate is unusual on its own.
    outliers = rng.normal([1.5, -1.5], 0.1, (1_000, 2))
    groups = {
        1: [*rng.multivariate_normal([0, 0], covariance, 4_000), *outliers],
        2: rng.multivariate_normal([9, 5], covariance, 4_000),
        3: np.ones((50, 2)),
        4: np.ones((1, 2)),
    }
    rows = [
        (grp, list(vector)) for grp, vectors in groups.items() for vector in vectors
    ]
    vectors = documents(spark, rows, "grp bigint, vector array<double>")
    estimates = index_by_id(
        RobustCovariance([0.01, 0.01]).fit(vectors).select("grp", "estimate.*"), "grp"
    )
    assert [estimates[grp]["size"] for grp in groups] == [5_000, 4_000, 50, 1]
    for grp, center in [(1, [0, 0]), (2, [9, 5]), (3, [1, 1]), (4, [1, 1])]:
        whitener = np.reshape(estimates[grp]["whitener"], (2, 2))
        assert estimates[grp]["center"] == pytest.approx(center, abs=0.06)
        expected = covariance * (grp < 3)
        assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(expected, abs=0.1)


def test_detects_outliers_per_group(spark):
    rng = Random(1)

    def make_table_text() -> str:
        return " | ".join(random_text(rng, rng.randint(50, 200)).split())

    rows = [(random_text(rng, rng.randint(100, 400)), "en", "news") for _ in range(300)]
    rows += [(make_table_text(), "en", "tables") for _ in range(40)]
    rows += [
        (make_table_text(), "en", "news"),
        (make_table_text(), "en", "rare"),
        (make_table_text(), None, None),
    ]
    rows += [(random_text(rng, 200), "en", None), (random_text(rng, 200), "xx", "rare")]
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCS_SCHEMA
    )
    quality_by_id = index_by_id(evaluate_quality(docs, min_group_size=30))
    assert {doc_id for doc_id, row in quality_by_id.items() if not row["kept"]} == {
        340,
        341,
        342,
    }


def test_statistics_match_brute_force_on_edge_cases(spark):
    rng = Random(2)
    line = " ".join(random_text(rng, 15).split())
    filler = random_text(rng, 70)
    # The first text has exactly 30% of its words in repeated n-grams.
    texts = [
        f"{line}\n{filler}\n{line}",
        f"{line}\n{line} \n \n \n{line}\r\n{line}",
        line,
        line,
    ]
    texts += [
        "a " * 9,
        "a " * 8,
        "x" * 100_000,
        random_text(rng, 300_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n % 9 or None, text, None, "s") for n, text in enumerate(texts)] * 2
    quality_df = evaluate_quality(
        with_conflicting_columns(
            documents(spark, rows, DOCS_SCHEMA), "n_words", "kept", "counts"
        )
    )
    assert row_multiset(quality_df.select("doc_id", *statistics(""))) == Counter(
        (doc_id, *statistics(text).values()) for doc_id, text, *_ in rows
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_empty_or_null_input(spark, rows):
    quality_df = evaluate_quality(documents(spark, rows, DOCS_SCHEMA))
    assert row_multiset(quality_df.select("kept", "distance")) == Counter(
        [(False, None)] * len(rows)
    )


def test_matches_brute_force_and_labels_on_generated_data(spark, given_dir):
    quality_by_id = index_by_id(quality_outliers(spark, given_dir))
    for doc in read_input_rows(given_dir, "documents"):
        assert quality_by_id[doc["doc_id"]].items() >= statistics(doc["text"]).items()
    confusion_matrix = Counter(
        (label["quality"], quality_by_id[label["doc_id"]]["kept"])
        for label in read_input_rows(given_dir, "labels")
        if not quality_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.2 * confusion_matrix[0, False]
