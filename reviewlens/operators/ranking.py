"""Ranking operators: top-N rows, global row numbers, exact medians and fixed-size samples."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.running import RunningSum, with_window_measures
from reviewlens.operators.skew import HotKeys
from reviewlens.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``; each task keeps only its top ``n``."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn("position", position)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a large group shuffles ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= n)


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values in each group."""
    return top_n_per_group(df, keys, [F.desc(column) for column in order_cols], 1).drop(
        "position"
    )


def most_frequent(df: DataFrame, column: str, n: int, count_col: str) -> DataFrame:
    """Return the ``n`` most frequent values, including null; ties sort ascending, nulls last."""
    counts = df.groupBy(column).agg(F.count("*").alias(count_col))
    ranked = top_n(counts, [F.desc(count_col), F.asc_nulls_last(column)], n)
    return ranked.select("position", column, count_col)


def with_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a consecutive, 1-based ``position`` in the given order to a DataFrame of any size.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.count("*"), F.max("_serial")).collect()
    )
    offsets, n_rows = [], 0
    for partition_id, partition_size, max_row_id in sorted(partition_stats):
        n_rows += partition_size
        offsets += [n_rows - max_row_id] * (partition_id + 1 - len(offsets))
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<long>"), F.col("_partition")
    )
    return sorted_df.select((F.col("_serial") + offset).alias("position"), *df.columns)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls and averaging the middle two for even counts.

    Avoids Spark's built-in ``median``, which holds a group's distinct values in one task's memory.
    """
    histogram = materialize(
        df.where(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    cumulative_counts = with_window_measures(
        histogram,
        HotKeys.find(histogram, keys),
        [value_col],
        {"at_most": RunningSum("count"), "at_least": RunningSum("count", reverse=True)},
    )
    middle_values = cumulative_counts.where("abs(at_most - at_least) <= count")
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, n: int, seed: int
) -> DataFrame:
    """Randomly sample exactly ``n`` rows per stratum, or all rows if the stratum has fewer.

    The sample depends only on the seed and the unique ``key_col``, not on partitioning.
    """
    sample_hash = F.xxhash64(F.lit(seed), key_col)
    return top_n_per_group(df, [stratum_col], [sample_hash, key_col], n).drop(
        "position"
    )
