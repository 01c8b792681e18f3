"""Build zero-filled contingency tables without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numbers import total


def pivot_counts(
    counts: DataFrame,
    keys: Sequence[str],
    category_col: str,
    values: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Sum ``count_col`` per key, pivoting the given ``values`` of ``category_col`` to columns."""
    pivoted = counts.groupBy(*keys).pivot(category_col, list(values)).sum(count_col)
    # Values that differ only in case make ambiguous column names, so fill under temporary names.
    temp_cols = [f"_{i}" for i in range(len(values))]
    return pivoted.toDF(*keys, *temp_cols).fillna(0, temp_cols).toDF(*keys, *values)


def zero_filled_counts(
    counts: DataFrame,
    keys: Sequence[str],
    category_col: str,
    values: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Sum ``count_col`` in long format, with one row per key and category in ``values``."""
    cells = (
        F.struct(
            F.lit(value).alias(category_col),
            total(count_col, F.col(category_col) == value).alias(count_col),
        )
        for value in values
    )
    grouped = counts.groupBy(*keys).agg(F.array(*cells).alias("_cells"))
    return grouped.select(*keys, F.inline("_cells"))
