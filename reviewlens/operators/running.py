"""Skew-aware window functions that avoid sorting a hot key in a single task.

Non-hot keys use a regular window. Hot keys are range-partitioned into slices; each slice is
windowed independently and then adjusted by a carry value aggregated from the other slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewlens.operators.skew import (
    HotKeys,
    broadcast_if_small,
    get_shuffle_partitions,
)
from reviewlens.sources.scratch import materialize


class WindowMeasure(Protocol):
    """A window function that can also be computed slice by slice."""

    column: str

    def over(
        self, value_col: str, keys: Sequence[str], order: Sequence[str], end: int
    ) -> Column:
        """Apply the window function to ``value_col``; ``end=-1`` excludes the current row."""

    def summarize(self, sort_key: Column) -> Column:
        """Return the aggregate expression that reduces a slice to a single value."""

    def add_carry(self, local: Column, carry: Column) -> Column:
        """Combine the slice-local result with the carry from the other slices."""


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a column, accumulated from the last row backwards if ``reverse``."""

    column: str
    reverse: bool = False

    def over(
        self, value_col: str, keys: Sequence[str], order: Sequence[str], end: int
    ) -> Column:
        return F.sum(value_col).over(_build_window_spec(keys, order, self.reverse, end))

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def add_carry(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local + carry, local, carry)


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null value at or before each row, or at or after it if ``reverse``."""

    column: str
    reverse: bool = False

    def over(
        self, value_col: str, keys: Sequence[str], order: Sequence[str], end: int
    ) -> Column:
        return F.last(value_col, ignorenulls=True).over(
            _build_window_spec(keys, order, self.reverse, end)
        )

    def summarize(self, sort_key: Column) -> Column:
        agg_func = F.min_by if self.reverse else F.max_by
        return agg_func(self.column, F.when(F.isnotnull(self.column), sort_key))

    def add_carry(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


@dataclass(frozen=True)
class FirstNonNull:
    """The key's first non-null value, repeated on every row. Reuses the forward measures' sort."""

    column: str

    def over(
        self, value_col: str, keys: Sequence[str], order: Sequence[str], end: int
    ) -> Column:
        unbounded_window = _build_window_spec(
            keys, order, False, Window.unboundedFollowing
        )
        return F.first(value_col, ignorenulls=True).over(unbounded_window)

    def summarize(self, sort_key: Column) -> Column:
        return F.min_by(self.column, F.when(F.isnotnull(self.column), sort_key))

    def add_carry(self, local: Column, carry: Column) -> Column:
        return carry


WindowMeasures = Mapping[str, WindowMeasure]


def with_window_measures(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str], measures: WindowMeasures
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``hot_keys.columns``.

    ``order`` must be unique within each key. Null is treated as a regular key value.
    """
    if not hot_keys:
        return _apply_windows(df, hot_keys.columns, order, measures)
    non_hot_df = _apply_windows(
        hot_keys.ordinary(df), hot_keys.columns, order, measures
    )
    hot_df = _apply_sliced_windows(hot_keys.crowded(df), hot_keys, order, measures)
    return non_hot_df.union(hot_df.select(non_hot_df.columns))


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], reverse: bool, end: int
) -> WindowSpec:
    # A frame from the current row to the last is quadratic in Spark, so reverse the sort instead.
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if reverse else F.asc, order)
    )
    return window.rowsBetween(Window.unboundedPreceding, end)


def _apply_windows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], measures: WindowMeasures
) -> DataFrame:
    return df.withColumns(
        {
            name: measure.over(measure.column, keys, order, end=0)
            for name, measure in measures.items()
        }
    )


def _apply_sliced_windows(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str], measures: WindowMeasures
) -> DataFrame:
    keys = hot_keys.columns
    n_slices = get_shuffle_partitions(df)
    partitioned_df = df.repartitionByRange(n_slices, *keys, *order)
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))

    slice_keys = [*keys, "_slice"]
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *(measure.summarize(sort_key).alias(name) for name, measure in measures.items())
    )
    # Join on a struct so that null keys still match their carry.
    join_key = F.struct(*slice_keys).alias("_place")
    carry_df = summary_df.select(
        join_key,
        *(
            measure.over(name, keys, ["_slice"], end=-1).alias(f"_carry_{name}")
            for name, measure in measures.items()
        ),
    )

    windowed_df = _apply_windows(
        sliced_df.repartitionById(n_slices, "_slice"), slice_keys, order, measures
    )
    adjusted_cols = {
        name: measure.add_carry(F.col(name), F.col(f"_carry_{name}"))
        for name, measure in measures.items()
    }
    # There is at most one carry row per slice, plus one per hot key.
    carry_df = broadcast_if_small(carry_df, n_slices + hot_keys.count)
    return (
        windowed_df.select("*", join_key)
        .join(carry_df, "_place")
        .withColumns(adjusted_cols)
    )
