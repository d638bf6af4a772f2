"""Minimum covariance determinant (MCD) estimation for many groups of vectors of any size.

Each group is hash-partitioned into bounded blocks. Concentration steps find the subset of each
block with the smallest covariance determinant (Rousseeuw and Van Driessen 1999), and the subsets'
moments are summed. The estimate is then reweighted over all vectors in the group.

Moments are the flattened sum of the outer products of ``(1, *vector)``, which makes them additive.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.llm.frames import ROW_KEY, materialize, with_computed_columns
from tonewire.operators.joins import lookup

_MAX_CONCENTRATION_STEPS = 100
_REWEIGHTING_QUANTILE = 0.99


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return a chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(support_fraction: float, dof: int) -> float:
    """Return the covariance correction for a normal distribution trimmed to ``support_fraction``."""
    variance = 2 / (9 * (dof + 2))
    cutoff = chi_square_quantile(support_fraction, dof) / (dof + 2)
    return support_fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(
        cutoff ** (1 / 3)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """MCD parameters and the numerical routines that run on executors.

    ``floors`` are per-dimension standard deviations that regularize the covariance, so a nearly
    constant feature does not turn every deviation into an outlier. ``support`` is the assumed
    fraction of inliers in a group. Each estimate is shrunk towards its family's average with a
    weight of ``prior_rows`` rows, which stabilizes small groups and barely affects large ones.
    """

    floors: tuple[float, ...]
    support: float = 0.6
    prior_rows: float = 100.0
    block_rows: int = 1_000

    def _whitening(self, moments: np.ndarray, factor: float = 1.0) -> np.ndarray:
        """Return the matrix that maps ``(1, *vector)`` to centred, whitened coordinates."""
        means = moments / moments[0, 0]
        centre = means[0, 1:]
        covariance = (
            factor * (means[1:, 1:] - np.outer(centre, centre))
            + np.diag(self.floors) ** 2
        )
        inv_cholesky = np.linalg.inv(np.linalg.cholesky(covariance))
        return np.column_stack([-inv_cholesky @ centre, inv_cholesky])

    def best_subset(self, vectors: np.ndarray) -> np.ndarray:
        """Return the moments of the lowest-determinant subset from three deterministic starts."""
        vectors = vectors[np.lexsort(vectors.T)]
        points = np.column_stack([np.ones(len(vectors)), vectors])
        subset_size = math.ceil(self.support * len(points))

        def compute_squared_distances(moments: np.ndarray) -> np.ndarray:
            return np.square(points @ self._whitening(moments).T).sum(axis=1)

        def run_concentration_steps(distances: np.ndarray) -> np.ndarray:
            moments = None
            for _ in range(_MAX_CONCENTRATION_STEPS):
                subset = points[
                    np.sort(np.argpartition(distances, subset_size - 1)[:subset_size])
                ]
                previous, moments = moments, subset.T @ subset
                if np.array_equal(previous, moments):
                    break
                distances = compute_squared_distances(moments)
            return moments

        deviations = np.abs(vectors - np.median(vectors, axis=0))
        scaled = deviations / np.hypot(np.median(deviations, axis=0), self.floors)
        classical_distances = compute_squared_distances(points.T @ points)
        starts = (
            np.square(scaled).sum(axis=1),
            scaled.max(axis=1),
            classical_distances,
        )
        return max(
            map(run_concentration_steps, starts),
            key=lambda m: np.prod(np.diag(self._whitening(m), 1)),
        )

    def whitenings(self, support_fraction: float, moments: pa.Array) -> list:
        moment_dim = len(self.floors) + 1
        factor = _consistency_factor(support_fraction, len(self.floors))
        matrices = _to_matrix(moments).reshape(-1, moment_dim, moment_dim)
        return [[self._whitening(matrix, factor).ravel() for matrix in matrices]]


def _coordinate_exprs(moment_dim: int) -> list[str]:
    """Return SQL for ``(1, *vector)``. These formulas have too many terms for the Column API."""
    return ["1D", *[f"vector[{i}]" for i in range(moment_dim - 1)]]


def _sum_moments(df: DataFrame, moment_dim: int, *keys: str) -> DataFrame:
    sums = ", ".join(f"sum(moments[{i}])" for i in range(moment_dim * moment_dim))
    return df.groupBy(*keys).agg(F.expr(f"array({sums})").alias("moments"))


def _estimate_whitening(
    moments: DataFrame, estimator: RobustCovarianceEstimator, support_fraction: float
) -> DataFrame:
    """Compute each group's ``whitening`` from partial moments of its central ``support_fraction``."""
    moment_dim = len(estimator.floors) + 1
    group_moments = materialize(
        _sum_moments(moments, moment_dim, "family", "group"), "moments"
    )
    priors = materialize(
        _sum_moments(group_moments, moment_dim, "family").toDF("family", "prior"),
        "families",
    )
    prior_weight = estimator.prior_rows / F.col("prior")[0]
    smoothed_moments = F.zip_with(
        "moments", "prior", lambda moment, prior: moment + prior_weight * prior
    )
    joined = lookup(group_moments, priors, "family", "group")
    kernel = partial(estimator.whitenings, support_fraction)
    estimates = with_computed_columns(
        joined, smoothed_moments, kernel, "whitening array<double>"
    )
    return materialize(estimates.select("group", "whitening"), "estimates")


def _with_mahalanobis_distance(
    df: DataFrame, estimates: DataFrame, moment_dim: int
) -> DataFrame:
    coordinates = _coordinate_exprs(moment_dim)
    whitened_exprs = (
        " + ".join(
            f"whitening[{axis * moment_dim + i}] * {coordinates[i]}"
            for i in range(axis + 2)
        )
        for axis in range(moment_dim - 1)
    )
    distance = F.sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)))
    joined = lookup(df, estimates, "group", F.struct(*ROW_KEY))
    return joined.withColumn("distance", distance).drop("whitening")


def with_robust_distance(
    df: DataFrame, estimator: RobustCovarianceEstimator, fit_condition: Column
) -> DataFrame:
    """Add the Mahalanobis ``distance`` of each ``vector`` from the centre of its ``group``.

    ``df`` must be materialized and have a row key and a ``family`` column. Estimates are fitted on
    all rows matching ``fit_condition``; groups with no such rows get null distances.
    """

    def compute_block_moments(block: pa.Table) -> pa.Table:
        moments = estimator.best_subset(_to_matrix(block["vector"].combine_chunks()))
        return block.select(["family", "group"])[:1].append_column(
            "moments", [[moments.ravel()]]
        )

    train_df = df.filter(fit_condition)
    row_key = F.struct(*ROW_KEY)
    moment_dim = len(estimator.floors) + 1
    num_blocks = F.ceil(F.count("*") / estimator.block_rows)
    block_counts = train_df.groupBy("group").agg(num_blocks.alias("blocks"))
    subset_moments = (
        lookup(train_df, materialize(block_counts, "blocks"), "group", row_key)
        .select(
            "family",
            "group",
            "vector",
            F.pmod(F.xxhash64(row_key), "blocks").alias("block"),
        )
        .groupBy("group", "block")
        .applyInArrow(
            compute_block_moments, "family string, group string, moments array<double>"
        )
    )
    raw_estimates = _estimate_whitening(subset_moments, estimator, estimator.support)
    max_distance = math.sqrt(chi_square_quantile(_REWEIGHTING_QUANTILE, moment_dim - 1))
    products = ", ".join(
        map(" * ".join, product(_coordinate_exprs(moment_dim), repeat=2))
    )
    inliers = _with_mahalanobis_distance(train_df, raw_estimates, moment_dim).filter(
        F.col("distance") <= max_distance
    )
    moments = inliers.withColumn("moments", F.expr(f"array({products})"))
    reweighted_estimates = _estimate_whitening(
        moments, estimator, _REWEIGHTING_QUANTILE
    )
    return _with_mahalanobis_distance(df, reweighted_estimates, moment_dim)
