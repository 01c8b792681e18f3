"""Weighted k-means over bags of terms, deterministic for a given input and seed.

Spark's k-means samples initial centroids per partition, so its results depend on partitioning.
This implementation avoids that with content-hash sampling and fixed-point integer sums.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CANDIDATES_PER_CLUSTER = 50
_TRIALS_PER_CENTROID = 8
_FIXED_POINT_SCALE = 1 << 20


class _SparseVectors:
    """Bags of features represented as L2-normalized sparse vectors."""

    def __init__(self, features: pa.Array | pa.ChunkedArray):
        lengths = pc.list_value_length(features).to_numpy()
        self.n = len(lengths)
        self.owners = np.repeat(np.arange(self.n), lengths)
        self.features = pc.list_flatten(features).to_numpy()
        self.values = 1 / np.sqrt(lengths[self.owners])

    def squared_distances(self, centre: np.ndarray) -> np.ndarray:
        dot_products = np.bincount(
            self.owners, centre[self.features] * self.values, self.n
        )
        return np.round(1 - 2 * dot_products + np.square(centre).sum(), 12)

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        return np.argmin([self.squared_distances(centre) for centre in centres], axis=0)

    def dense(self, index: int, n_features: int) -> np.ndarray:
        mask = self.owners == index
        return np.bincount(self.features[mask], self.values[mask], n_features)


def with_cluster(
    texts: DataFrame,
    weight_col: str,
    n_clusters: int,
    n_features: int,
    seed: int,
    max_iter: int = 20,
) -> DataFrame:
    """Add a ``cluster`` column based on ``terms``, weighted by positive integers in ``weight_col``.

    Terms are hashed into ``n_features`` buckets. Fewer than ``n_clusters`` clusters are produced
    only if there are fewer distinct feature vectors. Each iteration scans all points and collects
    only the per-centroid sums to the driver.
    """
    terms = F.when(F.size("terms") > 0, F.col("terms")).otherwise(F.array(F.lit("")))
    hashed = F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), F.lit(n_features))
    )
    features = F.sort_array(F.array_distinct(hashed)).alias("features")
    points = materialize(texts.groupBy(features).agg(F.sum(weight_col).alias("weight")))

    # Weighted sampling without replacement: keep the smallest exponential variates.
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "features"), 11) + 1
    ) / 2**53
    ranked = points.orderBy(-F.log(uniform) / F.col("weight"), "features")
    candidates = ranked.limit(n_clusters * _CANDIDATES_PER_CLUSTER).toArrow()
    if not len(candidates):
        return texts.withColumn("cluster", F.lit(0))
    centres = _initialize_centroids(candidates, n_clusters, n_features, seed)
    for _ in range(max_iter):
        previous_centres, centres = centres, _update_centroids(points, centres)
        if np.array_equal(previous_centres, centres):
            break

    @F.arrow_udf("int")
    def assign_cluster(feature_lists: pa.Array) -> pa.Array:
        return pa.array(_SparseVectors(feature_lists).nearest(centres), pa.int32())

    return texts.withColumn("cluster", assign_cluster(features))


def _initialize_centroids(
    candidates: pa.Table, k: int, n_features: int, seed: int
) -> np.ndarray:
    """Run greedy k-means++, keeping the lowest-cost distance-weighted sample at each step."""
    points = _SparseVectors(candidates["features"])
    weights = candidates["weight"].to_numpy()
    rng, centres, costs = np.random.default_rng(seed), [], 2.0 * weights
    while len(centres) < k and costs.any():
        trial_indices = rng.choice(
            points.n, _TRIALS_PER_CENTROID, p=costs / costs.sum()
        )
        trial_centres = [points.dense(index, n_features) for index in trial_indices]
        trial_costs = [
            np.minimum(costs, weights * points.squared_distances(c))
            for c in trial_centres
        ]
        best = np.argmin(np.sum(trial_costs, axis=1))
        centres.append(trial_centres[best])
        costs = trial_costs[best]
    return np.array(centres)


def _update_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the weighted mean of each cluster; empty clusters keep their current centroid."""
    partials = points.mapInArrow(
        partial(_partial_sums, centres=centres), "cell long, amount long"
    )
    flat_indices, totals = partials.groupBy("cell").sum("amount").toArrow().columns
    sums = np.zeros((len(centres), centres.shape[1] + 1))
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return np.divide(
        sums[:, :-1], sums[:, -1:], out=centres.copy(), where=sums[:, -1:] > 0
    )


def _partial_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted feature sums per cluster, with total weight as the last cell."""
    sums = np.zeros((len(centres), centres.shape[1] + 1), np.int64)
    for batch in batches:
        points = _SparseVectors(batch["features"])
        weights = batch["weight"].to_numpy()
        clusters = points.nearest(centres)
        scaled_values = np.rint(points.values * _FIXED_POINT_SCALE).astype(np.int64)
        np.add.at(
            sums,
            (clusters[points.owners], points.features),
            scaled_values * weights[points.owners],
        )
        np.add.at(sums, (clusters, -1), _FIXED_POINT_SCALE * weights)
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch({"cell": flat_indices, "amount": sums.flat[flat_indices]})
