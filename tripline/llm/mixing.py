"""Corpus sampling to match a target token distribution over domains.

Domain membership is probabilistic, so per-domain sampling rates would miss the targets. Each
document gets its own rate instead. Projected gradient descent finds bounded rates that minimise the
squared error between each domain's expected and target token counts. A document's gradient is its
posterior times one coefficient per domain, so each step is a single aggregation over a narrow
table, and only those few values pass through the driver.

All row-level processing uses built-in DataFrame functions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.columns import temp_column_name, with_struct_fields
from tripline.llm.domains import DomainClassifier
from tripline.sources.scratch import materialize

_log = logging.getLogger(__name__)

_STEPS_PER_CHECKPOINT = 10
# Keeps the preconditioner finite when the classifier cannot distinguish two domains.
_RIDGE = 0.02


@dataclass(frozen=True)
class Mixture:
    """Relative domain `weights`, and the sample size (`epochs`) as a multiple of the corpus.

    A domain without a weight keeps its share, and weights of unknown domains are ignored. Sampling
    rates are capped at `max_rate`. Fitting stops when every domain's error is within `tolerance` as
    a fraction of all tokens, when progress stalls, or after `max_steps`. Missed targets are logged.
    """

    weights: Mapping[str, float]
    epochs: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 60
    seed: int = 0

    def __post_init__(self):
        if min([*self.weights.values(), self.epochs, self.max_rate]) < 0:
            raise ValueError(
                f"weights, epochs and the greatest rate cannot be negative: {self}"
            )

    def targets(self, domains: Sequence[str], token_counts: np.ndarray) -> np.ndarray:
        """Return the target token count of each domain, given the current counts."""
        has_weight = np.array([domain in self.weights for domain in domains])
        weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        reallocated = token_counts[has_weight].sum() * weights / (weights.sum() or 1)
        return self.epochs * np.where(has_weight, reallocated, token_counts)


def _expected_tokens(
    docs: DataFrame, num_domains: int, factors: Sequence[Column]
) -> np.ndarray:
    """Sum factor * posterior * tokens over all documents, for each factor and domain."""
    tokens = F.col("n_rows") * F.col("n_tokens")
    sums = [
        F.sum(x * F.col("posterior")[k] * tokens)
        for x in factors
        for k in range(num_domains)
    ]
    return np.array([total or 0.0 for total in docs.agg(*sums).first()]).reshape(
        -1, num_domains
    )


def _apply_projected_steps(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """Apply gradient steps to the `rate` column, clipping to [0, `max_rate`] after each one."""

    def apply_step(rate: Column, step: Column) -> Column:
        new_rate = sum(
            (F.col("posterior")[k] * step[k] for k in range(len(steps[0]))), rate
        )
        return F.least(F.greatest(new_rate, F.lit(0.0)), F.lit(float(max_rate)))

    return (
        F.aggregate(F.lit(steps), F.col("rate"), apply_step) if steps else F.col("rate")
    )


def fit_rates(docs: DataFrame, domains: Sequence[str], mixture: Mixture) -> DataFrame:
    """Add a fitted sampling `rate` to rows of `n_rows`, `n_tokens` and a `posterior` over `domains`.

    Residuals are preconditioned with the inverse of the domain overlap matrix. This makes a unit
    step size safe, and the first step already meets the targets unless a rate is clipped.
    """
    num_domains, steps = len(domains), []
    initial_rate = float(min(mixture.epochs, mixture.max_rate))
    docs = materialize(docs.withColumn("rate", F.lit(initial_rate)))
    overlap = _expected_tokens(
        docs, num_domains, [F.col("posterior")[k] for k in range(num_domains)]
    )
    token_counts = overlap.sum(axis=0)
    targets = mixture.targets(domains, token_counts)
    expected = initial_rate * token_counts
    preconditioner = np.linalg.pinv(overlap + _RIDGE * np.diag(token_counts))
    abs_tol = mixture.tolerance * token_counts.sum() * mixture.epochs
    max_change = np.inf
    for _ in range(mixture.max_steps):
        if np.abs(targets - expected).max() <= abs_tol or max_change <= abs_tol / 10:
            break
        if len(steps) == _STEPS_PER_CHECKPOINT:
            docs = materialize(
                docs.withColumn("rate", _apply_projected_steps(steps, mixture.max_rate))
            )
            steps = []
        steps.append((preconditioner @ (targets - expected)).tolist())
        (new_expected,) = _expected_tokens(
            docs, num_domains, [_apply_projected_steps(steps, mixture.max_rate)]
        )
        max_change = np.abs(new_expected - expected).max()
        expected = new_expected
    if np.abs(targets - expected).max() > abs_tol:
        residuals = dict(zip(domains, np.rint(expected - targets).tolist()))
        _log.warning("the mixture misses its targets by these tokens: %s", residuals)
    return docs.withColumn("rate", _apply_projected_steps(steps, mixture.max_rate))


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Compute how many copies to sample of each distinct `doc_id` and `version` (text hash).

    The result has `n_rows`, `n_tokens`, `posterior` (domain and probability pairs), the most likely
    `domain`, the sampling `rate`, and `n_copies`: the rate stochastically rounded using a hash of
    the row, so that its expected value is the rate. Text is tokenized on ASCII whitespace.

    Texts are classified without truncation. A null or empty text has no tokens, and its posterior
    equals the prior. IDs may be null, and rows with the same ID but different text are planned
    separately. Exact duplicates all count towards the totals. Ties between domains are broken by
    name. Other columns are ignored, and empty input gives empty output.
    """
    domain_names = F.lit(list(classifier.domains))
    top_domain_idx = F.array_position("posterior", F.array_max("posterior")) - 1
    uniform_draw = F.pmod(
        F.xxhash64("doc_id", "version", F.lit(mixture.seed)), 1 << 32
    ) / (1 << 32)
    return fit_rates(classifier.classify(docs), classifier.domains, mixture).select(
        "doc_id",
        "version",
        "n_rows",
        "n_tokens",
        F.arrays_zip(
            domain_names.alias("domain"), F.col("posterior").alias("chance")
        ).alias("posterior"),
        domain_names[top_domain_idx].alias("domain"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("n_copies"),
    )


def sample_mixture(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Repeat each row of `docs` zero or more times, as determined by `plan_mixture`.

    Adds or replaces the columns `domain`, `n_tokens`, `rate` and `copy` (a zero-based index).
    """
    plan_col = temp_column_name()
    copy_col = temp_column_name()
    plan = plan_mixture(docs, classifier, mixture).where("n_copies > 0")
    plan_struct = F.col(plan_col)
    join_condition = [
        F.col("doc_id").eqNullSafe(plan_struct.doc_id),
        F.xxhash64("text") == plan_struct.version,
    ]
    copies = docs.join(
        plan.select(F.struct("*").alias(plan_col)), join_condition
    ).withColumn(copy_col, F.explode(F.sequence(F.lit(0), plan_struct.n_copies - 1)))
    fields = [
        plan_struct[field].alias(field) for field in ("domain", "n_tokens", "rate")
    ]
    return with_struct_fields(
        copies, F.struct(*fields, F.col(copy_col).alias("copy"))
    ).drop(plan_col, copy_col)
