"""Conform source datasets with differing column names and types to a canonical schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from reviewlens.functions.text import named

ColumnCandidates = Mapping[str, Sequence[str]]

_ROW_INDEX_BITS = 36

# Per-type sentinels that mark a column as missing from a file. They never occur in source data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent-column-5f0c1e9a7b3d'",
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7E308D",
    "timestamp": "TIMESTAMP '1600-01-01 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-01-01 00:00:00'",
}


class MissingColumnError(ValueError):
    """Raised when an input has none of the accepted names for a required column."""


def resolve_column(
    df: DataFrame, candidates: Sequence[str], source: str = "the input"
) -> str:
    """Return the first candidate name present in ``df``, regardless of its column order."""
    existing_cols = _find_existing_columns(df, candidates)
    if not existing_cols:
        raise MissingColumnError(
            f"Expected one of the columns {list(candidates)} in {source}, found {df.columns}"
        )
    return existing_cols[0]


def conform_columns(
    df: DataFrame,
    required: ColumnCandidates,
    optional: ColumnCandidates | None = None,
    source: str = "the input",
) -> DataFrame:
    """Rename columns to their canonical names, preserving other columns and the column order."""
    present_optional = {
        name: names
        for name, names in (optional or {}).items()
        if _find_existing_columns(df, names)
    }
    column_mapping = {
        resolve_column(df, names, source): name
        for name, names in {**required, **present_optional}.items()
    }
    renames = {old: new for old, new in column_mapping.items() if old != new}
    return df.withColumnsRenamed(renames) if renames else df


def conform_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast columns to their declared types, e.g. IDs that were exported as floating point.

    Timestamps declared as strings are formatted as ISO 8601. Timestamps without a time zone are
    treated as UTC.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _cast_to_declared_type(
            F.col(field.name), source_types[field.name], field.dataType
        )
        for field in target_schema
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def with_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a non-contiguous sequence number to a Parquet scan, by file path and then row index."""
    paths = df.select(F.col("_metadata.file_path").alias("_file")).distinct()
    # The unpartitioned window has one row per file, no more than Spark holds to plan the scan.
    rank = F.row_number().over(Window.orderBy("_file"))
    offsets = paths.withColumn(
        "_start", F.shiftleft(rank.cast("long"), _ROW_INDEX_BITS)
    )
    indexed = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), "_metadata.row_index"
    )
    seq = F.col("_start") + F.col("row_index")
    return indexed.join(offsets, "_file").select(
        seq.alias(output_col), *map(named, df.columns)
    )


def union_deliveries(
    dfs: Sequence[DataFrame], column: str, candidates: Sequence[str]
) -> DataFrame:
    """Union inputs that name a column differently, recording the original in ``source_column``."""

    def conform(df: DataFrame) -> DataFrame:
        source_col = resolve_column(df, candidates, "a delivery")
        return (
            df.drop(*(name for name in candidates if name != source_col))
            .withColumnRenamed(source_col, column)
            .withColumn("source_column", F.lit(source_col))
        )

    return reduce(DataFrame.unionByName, map(conform, dfs))


def with_sentinel_defaults(types: Mapping[str, DataType]) -> StructType:
    """Build a Parquet read schema that fills a file's missing columns with sentinels, not null."""
    defaults = {
        name: _MISSING_COLUMN_SENTINELS.get(dtype.simpleString(), "NULL")
        for name, dtype in types.items()
    }
    fields = (
        StructField(n, dtype, True, {"EXISTS_DEFAULT": defaults[n]})
        for n, dtype in types.items()
    )
    return StructType(list(fields))


def first_present_column(
    candidates: Sequence[str], types: Mapping[str, DataType], target_type: DataType
) -> Column:
    """Select the first candidate column present in each row's source file.

    The data must be read with a schema from ``with_sentinel_defaults``.
    """
    error_prefix = F.lit(f"Expected one of the columns {list(candidates)} in ")
    value = F.raise_error(F.concat(error_prefix, "_metadata.file_path"))
    for name in reversed(candidates):
        sentinel = _MISSING_COLUMN_SENTINELS.get(types[name].simpleString())
        is_present = (
            ~named(name).eqNullSafe(F.expr(sentinel)) if sentinel else F.lit(True)
        )
        value = F.when(
            is_present, _cast_to_declared_type(named(name), types[name], target_type)
        ).otherwise(value)
    return value


def _cast_to_declared_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, TimestampNTZType):
        value = F.concat(value.cast("string"), F.lit("Z")).cast(TimestampType())
    if isinstance(source_type, TimestampType | TimestampNTZType) and isinstance(
        target_type, StringType
    ):
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ssXXX")
    return value.cast(target_type)


def _find_existing_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    return [name for name in candidates if name in df.columns]
