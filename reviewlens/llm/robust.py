"""Minimum covariance determinant (MCD) estimation for many groups of any size.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), initialized
deterministically from the medians. Each step is one aggregation: moments are summed per shell (a
narrow bin of distance from the current estimate), and the innermost shells give the next estimate.
No points are sampled out, and only a group's per-shell aggregates are sent to a single task.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.frames import broadcast_if_small
from reviewlens.sources.scratch import materialize_as_table

_ESTIMATE_SCHEMA = (
    "n long, center array<double>, whitener array<double>, log_det double"
)
_SHELLS_PER_DOUBLING = 8
_BINS_PER_FLOOR = 8
_INLIER_FRACTION = 0.975
_MAD_TO_STDDEV = 1.4826


def fit_mcd(
    points: DataFrame,
    stddev_floors: Sequence[float],
    support_fraction: float = 0.6,
    tolerance: float = 0.02,
    max_steps: int = 30,
) -> DataFrame:
    """Return the size ``n``, robust ``center`` and ``whitener`` per ``group`` of vectors ``x``.

    The estimate uses the ``support_fraction`` of each group that locally minimizes the covariance
    determinant, so the remaining points can be arbitrary. ``stddev_floors`` regularize each
    dimension; without them, a mostly constant dimension would make the covariance singular.
    Iteration stops once no group's log determinant changes by more than ``tolerance``. A final
    reweighting step refits on all inliers, which makes the estimate far more precise.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least a half and less than all")
    cutoff = chi_square_quantile(_INLIER_FRACTION, len(stddev_floors))
    last_inlier_shell = math.log2(cutoff) * _SHELLS_PER_DOUBLING

    def compute_support_weights(shells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.clip(
            (support_fraction * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
        )

    def compute_inlier_weights(shells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.clip(last_inlier_shell - shells, 0, 1),
            compute_support_weights(shells, counts),
        )

    estimates = materialize_as_table(_initialize_from_medians(points, stddev_floors))
    for _ in range(max_steps):
        estimates = _refit(
            points, estimates, stddev_floors, compute_support_weights, support_fraction
        )
        if estimates.where(
            F.abs(F.col("before") - F.col("log_det")) > tolerance
        ).isEmpty():
            break
    return _refit(
        points, estimates, stddev_floors, compute_inlier_weights, _INLIER_FRACTION
    ).drop("before")


def squared_distance(d: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` (length ``d``) under its row's estimate."""
    whitened = (
        " + ".join(
            f"whitener[{i * d + j}] * (x[{j}] - center[{j}])" for j in range(i + 1)
        )
        for i in range(d)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def estimate_bytes(d: int) -> int:
    """Return the approximate size in bytes of one group's estimate in ``d`` dimensions."""
    return 8 * d * (d + 1) + 128


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, log_half = dof / 2, math.log(x / 2)
    powers = (shape + k for k in range(int(x) + 100))
    return math.fsum(
        math.exp(p * log_half - x / 2 - math.lgamma(p + 1)) for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _refit(
    points: DataFrame,
    estimates: DataFrame,
    stddev_floors: Sequence[float],
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    retained_fraction: float,
) -> DataFrame:
    """Refit the estimates, weighting each shell by ``weight_fn``.

    A consistency factor scales up the covariance to correct for using only the central
    ``retained_fraction`` of a normal distribution.
    """
    d = len(stddev_floors)
    ridge, (rows, columns) = np.diag(np.square(stddev_floors)), np.tril_indices(d)
    consistency_factor = retained_fraction / chi_square_cdf(
        chi_square_quantile(retained_fraction, d), d + 2
    )

    def estimate_from_shells(shells: pa.Table) -> pa.Table:
        shells = shells.sort_by("shell")
        counts = shells["count"].to_numpy()
        weights = weight_fn(shells["shell"].to_numpy(), counts)
        moments = weights @ np.stack(shells["sums"].to_numpy()) / (weights @ counts)
        center = moments[:d]
        second_moments = np.zeros((d, d))
        second_moments[rows, columns] = second_moments[columns, rows] = moments[d:]
        covariance = (
            consistency_factor * (second_moments - np.outer(center, center)) + ridge
        )
        estimate = _build_estimate(shells, counts.sum(), center, covariance)
        return estimate.append_column("before", shells["log_det"][:1])

    terms = [
        *(f"x[{i}]" for i in range(d)),
        *(f"x[{i}] * x[{j}]" for i, j in zip(rows, columns)),
    ]
    sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias("sums")
    shell = F.floor(F.log2(squared_distance(d) + 1e-3) * _SHELLS_PER_DOUBLING).alias(
        "shell"
    )
    joined_df = points.join(broadcast_if_small(estimates, estimate_bytes(d)), "group")
    shells_df = joined_df.groupBy("group", "log_det", shell).agg(
        F.count("*").alias("count"), sums
    )
    schema = f"group long, {_ESTIMATE_SCHEMA}, before double"
    return materialize_as_table(
        shells_df.groupBy("group").applyInArrow(estimate_from_shells, schema)
    )


def _initialize_from_medians(
    points: DataFrame, stddev_floors: Sequence[float]
) -> DataFrame:
    """Estimate each dimension's median and MAD from histogram bins much narrower than its floor."""
    bin_widths = [floor / _BINS_PER_FLOOR for floor in stddev_floors]

    def estimate_from_histogram(histogram: pa.Table) -> pa.Table:
        axes, bin_indices, counts = (
            histogram[name].to_numpy() for name in ("pos", "bin", "count")
        )
        center, scale = np.zeros((2, len(stddev_floors)))
        for axis, width in enumerate(bin_widths):
            values = bin_indices[axes == axis] * width
            weights = counts[axes == axis]
            center[axis] = _weighted_median(values, weights)
            scale[axis] = _MAD_TO_STDDEV * _weighted_median(
                abs(values - center[axis]), weights
            )
        covariance = np.diag(scale**2 + np.square(stddev_floors))
        return _build_estimate(histogram, counts[axes == 0].sum(), center, covariance)

    bin_index = F.rint(F.col("col") / F.lit(bin_widths)[F.col("pos")]).alias("bin")
    histogram_df = (
        points.select("group", F.posexplode("x"))
        .groupBy("group", "pos", bin_index)
        .count()
    )
    return histogram_df.groupBy("group").applyInArrow(
        estimate_from_histogram, f"group long, {_ESTIMATE_SCHEMA}"
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _build_estimate(
    group: pa.Table, n: int, center: np.ndarray, covariance: np.ndarray
) -> pa.Table:
    cholesky_factor = np.linalg.cholesky(covariance)
    return pa.table(
        {
            "group": group["group"][:1],
            "n": [int(n)],
            "center": [center],
            "whitener": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [2 * np.log(cholesky_factor.diagonal()).sum()],
        }
    )
