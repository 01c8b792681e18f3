"""Statistical procedures that operate on counts pre-aggregated in Spark."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.numbers import total

_MAX_NEWTON_ITERATIONS = 100
_NEWTON_TOLERANCE = 1e-12


def chi_square(
    counts_df: DataFrame, row_var: str, column_var: str, count_col: str
) -> DataFrame:
    """Compute the chi-square statistic and Cramer's V of a small, zero-filled contingency table."""
    observed = F.col(count_col)
    marginals_df = counts_df.withColumns(
        {
            "in_row": F.sum(observed).over(Window.partitionBy(row_var)),
            "in_column": F.sum(observed).over(Window.partitionBy(column_var)),
            "in_all": F.sum(observed).over(Window.partitionBy()),
        }
    ).where("in_row > 0 AND in_column > 0")
    expected = F.col("in_row").cast("double") * F.col("in_column") / F.col("in_all")
    summary_df = marginals_df.agg(
        total(observed).alias("n"),
        F.size(F.collect_set(row_var)).alias("n_rows"),
        F.size(F.collect_set(column_var)).alias("n_columns"),
        F.sum((observed - expected) ** 2 / expected).alias("statistic"),
    )
    min_dim = F.least("n_rows", "n_columns")
    statistic = F.when(min_dim > 1, F.col("statistic"))
    return summary_df.select(
        "n",
        "n_rows",
        "n_columns",
        F.when(min_dim > 1, F.expr("(n_rows - 1) * (n_columns - 1)"))
        .otherwise(0)
        .alias("dof"),
        statistic.alias("chi_square"),
        F.sqrt(F.try_divide(statistic, F.col("n") * (min_dim - 1))).alias("cramers_v"),
    )


def bootstrap_ratio(
    df: DataFrame,
    group_col: str,
    numerator: str,
    denominator: str,
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute each group's ratio of sums with its standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each resample gives every row a Poisson(1) weight. Rows with equal
    values are pooled into a single draw, so the cost of resampling depends on the number of
    distinct values rather than the number of rows.
    """

    @F.arrow_udf("array<long>")
    def draw_weights(seeds: pa.Array, sizes: pa.Array) -> pa.Array:
        samples = [
            np.random.default_rng(pool_seed % 2**64).poisson(size, n_resamples)
            for pool_seed, size in zip(seeds.to_pylist(), sizes.to_pylist())
        ]
        return pa.array(samples, pa.list_(pa.int64()))

    pooled_df = df.groupBy(group_col, numerator, denominator).count()
    pool_seed = F.xxhash64(F.lit(seed), group_col, numerator, denominator)
    # Resample 0 is the original data.
    weights = F.posexplode(
        F.array_prepend(draw_weights(pool_seed, "count"), F.col("count"))
    )
    weight = F.col("weight")
    is_original = F.col("resample") == 0
    ratios_df = (
        pooled_df.select(
            group_col, numerator, denominator, weights.alias("resample", "weight")
        )
        .groupBy(group_col, "resample")
        .agg(
            F.sum(weight).alias("n_units"),
            F.try_divide(
                F.sum(weight * F.col(numerator)), F.sum(weight * F.col(denominator))
            ).alias("share"),
        )
    )
    resampled_ratio = F.when(~is_original, F.col("share"))
    summary_df = ratios_df.groupBy(group_col).agg(
        F.max(F.when(is_original, F.col("n_units"))).alias("n_units"),
        F.max(F.when(is_original, F.col("share"))).alias("share"),
        F.sort_array(F.collect_list(resampled_ratio)).alias("shares"),
        F.percentile(resampled_ratio, 0.025).alias("ci_low"),
        F.percentile(resampled_ratio, 0.975).alias("ci_high"),
    )
    # Sum in sorted order so that floating-point results do not depend on partitioning.
    mean = F.aggregate("shares", F.lit(0.0), lambda acc, x: acc + x / F.size("shares"))
    sum_squares = F.aggregate(
        "shares", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) ** 2
    )
    std_error = F.sqrt(F.try_divide(sum_squares, F.size("shares") - 1))
    return summary_df.withColumn("mean", mean).select(
        group_col, "n_units", "share", std_error.alias("std_error"), "ci_low", "ci_high"
    )


def fit_ridge_logistic(
    counts_df: DataFrame, terms: Sequence[str], trials_col: str, successes_col: str
) -> DataFrame:
    """Fit a logistic regression on binary terms with a unit ridge penalty and return odds ratios.

    ``counts_df`` has one row per combination of terms, so its size does not grow with the data.
    The counts are sufficient statistics, so Newton's method needs no further pass over the data.
    """
    counts = np.array(
        sorted(counts_df.select(*terms, trials_col, successes_col).collect()),
        dtype=float,
    )
    counts = counts.reshape(-1, len(terms) + 2)
    design = counts[:, :-2]
    n = counts[:, -2]
    k = counts[:, -1]

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return n @ np.logaddexp(0, logits) - k @ logits + weights @ weights / 2

    weights = np.zeros(len(terms))
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (n * probs - k) + weights
        hessian = (design.T * (n * probs * (1 - probs))) @ design + np.eye(len(terms))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 0.1 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            break
    results = {
        "term": list(terms),
        trials_col: (n @ design).astype(int),
        "odds_ratio": np.exp(weights),
    }
    return counts_df.sparkSession.createDataFrame(pa.table(results))
