"""Mitigate data skew so that a hot key is not processed by a single task.

Aggregations combine on the map side and Spark splits skewed join partitions automatically. This
module covers the rest: detecting hot keys before a window, and joins that Spark leaves skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.scratch import materialize


class SessionSetting(NamedTuple):
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def value_for(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# The row count above which a key is hot, the row count per side of a join tile, and the maximum
# number of keys that a filter may broadcast.
HOT_KEY_ROWS = SessionSetting("spark.reviewlens.hotKeyRows", 200_000)
TILE_ROWS = SessionSetting("spark.reviewlens.tileRows", 2_000)
MAX_BROADCAST_KEYS = SessionSetting("spark.reviewlens.broadcastKeys", 1_000_000)

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_PUSHDOWN_RANGES = 32
_BLOOM_BITS_PER_KEY = 3


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` does not exceed ``MAX_BROADCAST_KEYS``."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_KEYS.value_for(df) else df


def weighted_sample(df: DataFrame, columns: Sequence[str], threshold: int) -> DataFrame:
    """Sample enough rows to detect keys above the threshold; each represents ``weight`` rows."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    return (
        df.select(*columns)
        .sample(fraction, seed=0)
        .withColumn("weight", F.lit(1 / fraction))
    )


@dataclass(frozen=True)
class HotKeys:
    """Key values that have too many rows for a single task.

    Their hashes stay in a DataFrame that is joined and never collected, regardless of its size.
    """

    columns: tuple[str, ...]
    hashes: DataFrame | None = None
    count: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], threshold: int | None = None
    ) -> "HotKeys":
        """Estimate the hot keys from a sample of the key columns.

        The estimate only affects how work is partitioned; it never changes a result.
        """
        threshold = threshold or HOT_KEY_ROWS.value_for(df)
        hot_keys_df = (
            weighted_sample(df, columns, threshold)
            .groupBy(F.xxhash64(*columns).alias("_hot"))
            .agg(F.sum("weight").alias("n_rows"))
            .where(F.col("n_rows") > threshold)
        )
        if hot_keys_df.isEmpty():
            return cls(tuple(columns))
        hashes_df = materialize(hot_keys_df.select("_hot"))
        return cls(tuple(columns), hashes_df, hashes_df.count())

    def __bool__(self) -> bool:
        return self.count > 0

    def crowded(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._joined(df, "left_semi")

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hashes_df = broadcast_if_small(self.hashes, self.count)
        return df.join(hashes_df, F.xxhash64(*self.columns) == F.col("_hot"), how)


def aggregate_colocated(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation whose steps all group within ``keys``, with one shuffle for all steps.

    Keys with more than ``TILE_ROWS`` rows are not repartitioned first, so their aggregation is
    still distributed across the cluster.
    """
    hot_keys = HotKeys.find(df, keys, TILE_ROWS.value_for(df))
    if not hot_keys:
        return agg_func(df.repartition(*keys))
    return agg_func(hot_keys.ordinary(df).repartition(*keys)).union(
        agg_func(hot_keys.crowded(df))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class KeyFilter:
    """Filters large tables by a set of keys, which should be cheap to read twice.

    The keys are counted unless ``n_keys`` gives their row count. A small key set is broadcast, so
    unmatched rows are dropped before any shuffle. A larger one is deduplicated and materialized so
    that Spark can split skewed join partitions, and a fixed-size Bloom filter is broadcast instead.
    """

    def __init__(self, keys: DataFrame, n_keys: int | None = None):
        broadcast_limit = MAX_BROADCAST_KEYS.value_for(keys)
        n_keys = keys.count() if n_keys is None else n_keys
        if n_keys > broadcast_limit:
            keys = materialize(keys.distinct())
            n_keys = keys.count()
        self._is_small = n_keys <= broadcast_limit
        self._keys = keys

    def restrict(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        keys = F.broadcast(self._keys) if self._is_small else self._keys
        candidates_df = df if self._is_small else self.thin(df)
        return candidates_df.join(keys, keys.columns, "left_semi").select(df.columns)

    def thin(self, df: DataFrame) -> DataFrame:
        """Prefilter by key without a shuffle, keeping all matches and possibly false positives."""
        if self._is_small:
            return self.restrict(df)
        word_index, bitmask = self._bloom_place()
        has_bits = F.col("_bits").bitwiseAND(bitmask) == bitmask
        return df.join(
            F.broadcast(self._bloom),
            (word_index == F.col("_word")) & has_bits,
            "left_semi",
        )

    def seek(self, df: DataFrame) -> DataFrame:
        """Filter like ``restrict``, for source files sorted by a single integer key.

        A few range predicates covering the keys are pushed down so the scan skips other pages.
        """
        return self.restrict(df.where(self._ranges))

    @cached_property
    def _ranges(self) -> str:
        [key] = self._keys.columns
        min_key, max_key = self._keys.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return "false"
        bucket = F.expr(f"{key} div {(max_key - min_key) // _MAX_PUSHDOWN_RANGES + 1}")
        ranges = (
            self._keys.dropna().groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        )
        return " OR ".join(
            f"{key} >= {lower}L AND {key} <= {upper}L" for _, lower, upper in ranges
        )

    @cached_property
    def _bloom(self) -> DataFrame:
        word_index, bitmask = self._bloom_place()
        keys_by_word = self._keys.groupBy(word_index.alias("_word"))
        return materialize(keys_by_word.agg(F.bit_or(bitmask).alias("_bits")))

    def _bloom_place(self) -> tuple[Column, Column]:
        """Return a key's word index and bitmask in the Bloom filter."""
        key_cols = [
            F.col(field.name).cast(field.dataType) for field in self._keys.schema
        ]
        word_index = F.pmod(
            F.xxhash64(*key_cols),
            F.lit(max(1, MAX_BROADCAST_KEYS.value_for(self._keys))),
        )
        shifts = (F.hash(F.lit(seed), *key_cols) for seed in range(_BLOOM_BITS_PER_KEY))
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return word_index, reduce(lambda a, b: a.bitwiseOR(b), bits)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that was just aggregated by the same keys.

    Spark splits a skewed partition only when both sides come directly from a shuffle, and it
    would reuse the aggregation's shuffle here. A redundant join key forces new shuffles.
    """
    redundant_key = F.hash(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    joined_df = df.withColumn("_spread", redundant_key).join(
        lookup_df.withColumn("_spread", redundant_key), [*keys, "_spread"], how
    )
    return joined_df.drop("_spread")
