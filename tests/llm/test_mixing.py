"""Test document sampling rates against the mixture targets using dense matrix calculations."""

from __future__ import annotations

from collections import Counter
from random import Random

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
    split_words,
)
from tests.support import row_multiset, get_physical_plan
from tripline.llm.domains import DomainClassifier
from tripline.llm.mixing import Mixture, fit_rates, plan_mixture, sample_mixture
from tripline.llm.queries import TRAINING_MIXTURE, mixture_rates

LABELS_SCHEMA = "doc_id bigint, domain string"


def solve_mixture(spark, mixture: Mixture):
    """Fit sampling rates for documents with high-entropy domain posteriors.

    Return the domain-by-document matrix of expected token counts and the fitted rates.
    """
    rng = np.random.default_rng(3)
    posteriors = rng.dirichlet([0.9, 0.4, 0.2], 300)
    token_counts = rng.integers(1, 900, 300)
    rows = [
        (1, int(count), list(posterior))
        for count, posterior in zip(token_counts, posteriors)
    ]
    posteriors_df = documents(
        spark, rows, "n_rows bigint, n_tokens bigint, posterior array<double>"
    )
    fitted = records(fit_rates(posteriors_df, "abc", mixture))
    matrix = np.array(
        [np.multiply(row["posterior"], row["n_tokens"]) for row in fitted]
    ).T
    return matrix, np.array([row["rate"] for row in fitted])


def test_meets_targets_with_active_rate_bound(spark):
    matrix, rates = solve_mixture(spark, Mixture({"a": 5, "b": 9, "c": 6}, epochs=0.5))
    assert matrix @ rates / matrix.sum() == pytest.approx(
        [0.125, 0.225, 0.15], abs=1e-3
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_infeasible_targets_are_approximated_and_logged(spark, caplog):
    matrix, rates = solve_mixture(
        spark, Mixture({"a": 0, "b": 0, "c": 1}, max_rate=2, max_steps=25)
    )
    residual, baseline_residual = (
        matrix @ x - [0, 0, matrix.sum()] for x in (rates, np.ones(len(rates)))
    )
    assert np.linalg.norm(residual) < 0.8 * np.linalg.norm(baseline_residual)
    assert (rates.min(), rates.max()) == (0, 2) and "misses its targets" in caplog.text


def test_unweighted_domain_keeps_original_share():
    mixture = Mixture({"a": 1, "b": 3, "unknown": 9}, epochs=2)
    assert list(mixture.targets("abc", np.array([60, 20, 20]))) == [40, 120, 40]
    with pytest.raises(ValueError):
        Mixture({"a": -1})


def test_sampling_matches_plan_on_edge_cases(spark):
    rng = Random(3)
    texts = [random_text(rng, 60, "xyz" if i % 4 == 0 else "abc") for i in range(200)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, random_text(rng, 9_000, "abc")]),
        (None, texts[0]),
    ]
    rows += [rows[1], rows[1], (2, texts[0])]
    docs = with_conflicting_columns(
        documents(spark, rows), "rate", "copy", "posterior", "number"
    )
    labels = [(n, "late" if n % 4 == 0 else "early") for n in range(4, 99)]
    labels += [(None, "x"), (7, None)]
    classifier = DomainClassifier.fit(docs, documents(spark, labels, LABELS_SCHEMA))
    mixture = Mixture({"early": 1, "late": 1})
    plan = records(plan_mixture(docs, classifier, mixture))
    assert Counter(
        (row["doc_id"], row["n_tokens"]) for row in plan for _ in range(row["n_rows"])
    ) == Counter((doc_id, len(split_words(text))) for doc_id, text in rows)
    held_out = [row for row in plan if row["doc_id"] in range(100, 200)]
    assert all(
        (row["domain"] == "late") == (row["doc_id"] % 4 == 0) for row in held_out
    )
    assert row_multiset(
        sample_mixture(docs, classifier, mixture).select("doc_id", "copy")
    ) == Counter(
        (row["doc_id"], copy)
        for row in plan
        for copy in [*range(row["n_copies"])] * row["n_rows"]
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (2, None)]])
def test_samples_each_document_once_without_labels(spark, rows):
    docs = documents(spark, rows)
    classifier = DomainClassifier.fit(docs, documents(spark, [], LABELS_SCHEMA))
    assert row_multiset(
        sample_mixture(docs, classifier, TRAINING_MIXTURE).select(docs.columns)
    ) == row_multiset(docs)


def test_meets_targets_on_generated_data_without_python_tasks(spark, given_dir):
    rates_df = mixture_rates(spark, given_dir)
    plan = index_by_id(rates_df)
    domain_shares = Counter()
    total_tokens = sum(row["n_tokens"] for row in plan.values())
    for row in plan.values():
        for domain, probability in map(dict.values, row["posterior"]):
            domain_shares[domain] += (
                row["rate"] * row["n_tokens"] * probability / total_tokens
            )
    assert domain_shares == pytest.approx(TRAINING_MIXTURE.weights, abs=1e-3)
    labelled_ids = {label["doc_id"] for label in read_input_rows(given_dir, "labels")}
    unlabelled_docs = [
        doc
        for doc in read_input_rows(given_dir, "documents")
        if doc["doc_id"] not in labelled_ids
    ]
    assert (
        np.mean(
            [plan[doc["doc_id"]]["domain"] == doc["lang"] for doc in unlabelled_docs]
        )
        > 0.85
    )
    assert not any(
        keyword in get_physical_plan(rates_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
