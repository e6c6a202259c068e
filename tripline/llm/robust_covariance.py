"""Minimum covariance determinant (MCD) estimation for many groups at once, using all their rows.

Implements the algorithm of Rousseeuw and Van Driessen (1999). A concentration step (C-step) refits
on the rows closest to the current estimate, which lowers the determinant. Many random starts are
tried on a small sample of each group, and the best is refined with C-steps on the full group.

To find the closest rows without sorting a group, moments are summed per narrow distance bucket
(`shell`), which is a plain aggregation regardless of group size. The bucket containing the cutoff
is weighted proportionally.

Estimates stay in a DataFrame and are joined to the rows, so the number of groups is also unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import lengths_to_offsets, to_list_array, to_struct_array
from tripline.operators.joins import MAX_BROADCAST_BYTES, HotKeys
from tripline.operators.ranking import top_n_per_group
from tripline.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_ESTIMATE_SCHEMA = "struct<size: double, center: array<double>, whitener: array<double>, log_determinant: double>"
# Buckets per unit of log squared distance, and the bounds that the log is clamped to.
_SHELLS_PER_UNIT = 16
_INNERMOST = -4
_OUTERMOST = 12
_CONVERGENCE_TOLERANCE = 0.02
_START_ROWS = 500
_STARTS = 60
_STEPS_PER_START = 8


def chi_square_cdf(value: float, degrees: int) -> float:
    """Return the chi-square cumulative probability at a positive value."""
    half, shape = value / 2, degrees / 2
    return sum(
        exp((shape + k) * log(half) - half - lgamma(shape + k + 1)) for k in range(400)
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) for `probability`, found by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, degrees) < probability else (low, mid)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of column `vector` under column `estimate`."""
    offsets = [f"(vector[{i}] - estimate.center[{i}])" for i in range(dimensions)]
    whitened = (
        " + ".join(
            f"estimate.whitener[{i * dimensions + j}] * {offsets[j]}"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the correction for a covariance fitted on the central `fraction` of normal data."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _as_estimates(
    sizes: np.ndarray, centers: np.ndarray, covariances: np.ndarray
) -> pa.Array:
    num_groups, dimensions = centers.shape
    whiteners = np.linalg.inv(np.linalg.cholesky(covariances))
    return to_struct_array(
        size=sizes.astype(np.float64),
        center=to_list_array(centers.ravel(), np.full(num_groups, dimensions)),
        whitener=to_list_array(whiteners.ravel(), np.full(num_groups, dimensions**2)),
        log_determinant=np.linalg.slogdet(covariances)[1],
    )


def _best_initial_estimate(
    sample: np.ndarray, fraction: float, correction: float, ridge: np.ndarray
) -> tuple:
    """Return the center and covariance with the lowest determinant across random starts."""
    size, dimensions = sample.shape
    subsets = np.random.default_rng(0).integers(size, size=(_STARTS, dimensions + 1))
    support_size = ceil(fraction * size)
    for _ in range(_STEPS_PER_START):
        centers = sample[subsets].mean(axis=1, keepdims=True)
        centered = sample[subsets] - centers
        offsets = sample - centers
        covariances = (
            correction * centered.transpose(0, 2, 1) @ centered / subsets.shape[1]
            + ridge
        )
        distances = (offsets @ np.linalg.inv(covariances) * offsets).sum(axis=2)
        subsets = np.argpartition(distances, support_size - 1)[:, :support_size]
    best = np.linalg.slogdet(covariances)[1].argmin()
    return centers[best, 0], covariances[best]


@dataclass(frozen=True)
class RobustCovariance:
    """Finds the `support` fraction of each group with the minimum covariance determinant.

    The squares of `least_spreads`, one per dimension, are added to the diagonal of every estimate.
    Without this regularization, any deviation in a mostly constant feature has infinite distance.
    """

    least_spreads: Sequence[float]
    support: float = 0.75
    max_steps: int = 10

    def fit(self, df: DataFrame) -> DataFrame:
        """Return an `estimate` per `grp`. `df` needs a `vector` column and should be cheap to scan.

        After the determinants converge, each group is refitted on all rows within its 97.5%
        ellipsoid. Extra columns, such as an id, let rows with equal vectors be sampled separately.
        """
        dimensions = len(self.least_spreads)
        distance = squared_distance(dimensions)
        log_distance = F.least(
            F.log(F.greatest(distance, F.lit(exp(_INNERMOST)))), F.lit(_OUTERMOST)
        )
        change_metric = F.expr("max(abs(before - estimate.log_determinant))")
        sizes, num_groups = materialize_with_count(
            df.groupBy("grp").agg(F.count("*").alias("size"))
        )
        join_rows = self._joiner(df, num_groups)
        sample_key = F.pmod(F.xxhash64(*df.columns), F.col("size"))
        estimates = materialize(
            self._start(join_rows(sizes).withColumn("draw", sample_key))
        )
        for _ in range(self.max_steps):
            bucketed_df = join_rows(estimates).withColumn(
                "shell", F.floor(log_distance * _SHELLS_PER_UNIT)
            )
            estimates, (max_change,) = materialize_with_metrics(
                self._refit(bucketed_df, self.support), change_metric
            )
            if (max_change or 0) < _CONVERGENCE_TOLERANCE:
                break
        is_outlier = distance > chi_square_quantile(0.975, dimensions)
        bucketed_df = join_rows(estimates).withColumn("shell", is_outlier.cast("long"))
        return materialize(
            self._refit(bucketed_df, 0.975, first_shell=True).drop("before")
        )

    def _start(self, df: DataFrame) -> DataFrame:
        """Compute an initial estimate per group from the rows with a low sampling key, `draw`."""
        fraction = self.support
        ridge = np.diag(np.square(self.least_spreads))
        correction = _consistency_factor(fraction, len(ridge))

        def fit_samples(groups: pa.Array) -> pa.Array:
            samples = (
                rows.values.flatten().to_numpy().reshape(-1, len(ridge))
                for rows in groups
            )
            centers, covariances = zip(
                *(
                    _best_initial_estimate(x, fraction, correction, ridge)
                    for x in samples
                )
            )
            sizes = groups.value_lengths().to_numpy()
            return _as_estimates(sizes, np.array(centers), np.array(covariances))

        sampled_df = df.where(F.col("draw") < _START_ROWS).select(
            "grp", "vector", "draw"
        )
        # Duplicate rows share a sampling key, so the sample size also needs an explicit cap.
        sampled_df = top_n_per_group(
            sampled_df, ["grp"], ["draw", "vector"], _START_ROWS
        )
        sample = F.sort_array(F.collect_list("vector")).alias("sample")
        samples = sampled_df.groupBy("grp").agg(sample)
        return samples.select(
            "grp",
            F.arrow_udf(fit_samples, _ESTIMATE_SCHEMA)("sample").alias("estimate"),
        )

    def _joiner(
        self, df: DataFrame, num_estimates: int
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins estimates to `df`: broadcast if they fit, else salted."""
        if (
            num_estimates * 8 * (len(self.least_spreads) + 3) ** 2
            <= MAX_BROADCAST_BYTES
        ):
            return lambda group_df: df.join(F.broadcast(group_df), "grp")
        hot_groups = HotKeys(df, ["grp"])
        return lambda group_df: hot_groups.join(df, group_df)

    def _refit(
        self, bucketed_df: DataFrame, fraction: float, first_shell: bool = False
    ) -> DataFrame:
        """Refit each group on its closest `fraction` of rows, or on its first distance bucket."""
        dimensions = len(self.least_spreads)
        ridge = np.diag(np.square(self.least_spreads))
        upper = np.triu_indices(dimensions + 1)
        correction = _consistency_factor(fraction, dimensions)
        terms = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
        moments = ", ".join(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper))

        def estimate_from_moments(groups: pa.Array) -> pa.Array:
            num_buckets = groups.value_lengths().to_numpy()
            group_starts = lengths_to_offsets(num_buckets)[:-1]
            sums = groups.flatten().flatten().to_numpy().reshape(-1, len(upper[0]))
            counts = sums[:, 0]
            sizes = np.add.reduceat(counts, group_starts)
            preceding_rows = np.cumsum(counts) - counts
            support_sizes = (
                counts[group_starts] if first_shell else np.ceil(fraction * sizes)
            )
            remaining = (
                np.repeat(support_sizes + preceding_rows[group_starts], num_buckets)
                - preceding_rows
            )
            support_sums = np.add.reduceat(
                sums * np.clip(remaining / counts, 0, 1)[:, None], group_starts
            )
            means = np.empty((len(support_sums), dimensions + 1, dimensions + 1))
            means[:, upper[0], upper[1]] = means[:, upper[1], upper[0]] = (
                support_sums / support_sums[:, :1]
            )
            centers = means[:, 0, 1:]
            covariances = means[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :]
            return _as_estimates(sizes, centers, correction * covariances + ridge)

        sorted_moments = F.sort_array(F.collect_list(F.struct("shell", "moments")))[
            "moments"
        ]
        return (
            bucketed_df.groupBy("grp", "shell")
            .agg(
                F.expr(f"array({moments})").alias("moments"),
                F.max("estimate.log_determinant").alias("before"),
            )
            .groupBy("grp")
            .agg(sorted_moments.alias("shells"), F.max("before").alias("before"))
            .withColumn(
                "estimate",
                F.arrow_udf(estimate_from_moments, _ESTIMATE_SCHEMA)("shells"),
            )
            .drop("shells")
        )
