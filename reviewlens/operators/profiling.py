"""Profile table sizes, column widths and referential integrity."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reviewlens.functions.numbers import total
from reviewlens.functions.text import named
from reviewlens.operators.ranking import top_n

# A sheet column's width is its longest text plus padding, capped at MAX_WIDTH.
WIDTH_PADDING = 2
MAX_WIDTH = 80
# Marks a column whose values have already been replaced by their display lengths.
_IS_LENGTH_METADATA_KEY = "reviewlens.is_length"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its size, column names and likely join keys."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        key_cols = [
            column for column in df.columns if column.rpartition("_")[2] == "id"
        ]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.lit(",".join(key_cols)).alias("key_columns"),
        )

    return reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )


def preview_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, each as a JSON ``record`` with its ``position``."""
    record = F.to_json(F.struct(*map(named, df.columns)), {"ignoreNullFields": "false"})
    return top_n(df, order, n).select("position", record.alias("record"))


def compute_cell_lengths(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Replace each value with its display length, except in ``passthrough_cols``.

    ``column_widths`` gives the same result as on the original values, even after joining
    on passthrough columns or renaming columns.
    """
    lengths = {
        field.name: _display_length(field).alias(
            field.name, metadata={_IS_LENGTH_METADATA_KEY: True}
        )
        for field in df.schema
    }
    return df.select(
        *(
            named(name) if name in passthrough_cols else lengths[name]
            for name in df.columns
        )
    )


def column_widths(df: DataFrame) -> DataFrame:
    """Return one row per column with its maximum value length and display width."""
    # Headers derived from data may be blank or differ only in case, so refer to columns by position.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.coalesce(F.max(_display_length(field)), F.lit(0)).alias("max_length"),
        )
        for position, (name, field) in enumerate(
            zip(df.columns, positional_df.schema), start=1
        )
    )
    padded_width = F.greatest("max_length", F.length("column_name")) + WIDTH_PADDING
    return (
        positional_df.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("width", F.least(padded_width, F.lit(MAX_WIDTH)))
    )


def compute_sheet_widths(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the column widths of every sheet, labelled by ``sheet`` name."""
    output_cols = ("position", "column_name", "max_length", "width")
    widths = (
        column_widths(df).select(F.lit(name).alias("sheet"), *output_cols)
        for name, df in sheets.items()
    )
    return reduce(DataFrame.union, widths)


def add_widths_table(sheets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the export sheets plus a ``column_widths`` table."""
    return {**sheets, "column_widths": compute_sheet_widths(sheets)}


def audit_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Count child rows whose ``foreign_key`` is null, orphaned or matched in ``parent_df.id``.

    Returns a single row. Duplicates are detected using ``id_cols`` and a hash of the full row,
    which avoids shuffling long text columns.
    """
    row_hash = F.xxhash64(*map(named, child_df.columns))
    key_counts = (
        child_df.groupBy(*dict.fromkeys([foreign_key, *id_cols]), row_hash)
        .count()
        .groupBy(F.col(foreign_key).alias("key"))
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_distinct"))
    )
    joined = key_counts.join(
        parent_df.select("id"), F.col("key") == F.col("id"), "left"
    )
    is_orphan = F.isnotnull("key") & F.isnull("id")
    return joined.agg(
        total("n").alias("n_rows"),
        total("n", F.isnull("key")).alias("n_null"),
        total("n", is_orphan).alias("n_orphan"),
        total("n", F.isnotnull("id")).alias("n_matched"),
        F.count_if(is_orphan).alias("n_orphan_keys"),
        total(F.col("n") - F.col("n_distinct")).alias("n_repeats"),
    )


def _display_length(field: StructField) -> Column:
    if _IS_LENGTH_METADATA_KEY in field.metadata:
        return named(field.name)
    return F.length(
        _format_for_display(named(field.name), field.dataType.simpleString())
    )


def _format_for_display(value: Column, data_type: str) -> Column:
    """Format a value as sheet text; doubles use fixed-point notation with at least one decimal."""
    if data_type != "double":
        return value.cast("string")
    fixed_point = F.regexp_replace(
        value.try_cast("decimal(38, 20)"), r"(?<!\.)0+\z", ""
    )
    return F.coalesce(fixed_point, value.cast("string"))
