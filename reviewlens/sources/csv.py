"""Lossless CSV I/O that preserves quoted line breaks, escaped quotes, whitespace and NUL.

Multiline CSV is not splittable, so each file is read by a single task. Split large inputs across
many files, as ``write_csv`` does.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reviewlens.sources import csv_records, files
from reviewlens.sources.conform import resolve_column
from reviewlens.sources.schemas import TAGGED_COLUMNS

# Pickle the parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_records)

# The last two options stop the parser dropping NUL next to a quote and rewriting quoted newlines.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with headers to a new directory. Nulls are blank; empty strings are ``""``."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_text_csv(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read CSV with all columns as strings, without converting blanks or ``NA`` to null.

    ``path`` is a file or a directory, which is read recursively. Each record may end in LF or CRLF.
    All files must share a header that includes ``required``. Malformed records raise an error.
    """
    uris = files.list_file_uris(spark, path, recursiveFileLookup=True)
    first_file = uris.first()
    header = next(csv_records.iter_records(first_file.uri), []) if first_file else []
    schema = StructType([StructField(name, StringType()) for name in header])
    df = uris.mapInArrow(partial(csv_records.read_files, header=header), schema)
    for column in required:
        resolve_column(df, [column], f"the header of {path}")
    return df


def read_tagged_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read the tagged-comment export; columns beyond the nine required ones pass through."""
    return read_text_csv(spark, path, TAGGED_COLUMNS)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with the given schema, distinguishing nulls from empty strings."""
    names = schema.names
    if len({name.lower() for name in names}) < len(names):
        # Column names derived from data may differ only in case, which Spark's reader rejects.
        schema = StructType(
            [StructField(f"_{i}", f.dataType) for i, f in enumerate(schema)]
        )
    # The parser substitutes this sentinel for unquoted blanks; by default ``""`` would be null too.
    reader = spark.read.options(
        multiLine="true", nullValue="\x00null\x00", **_CSV_OPTIONS
    )
    return reader.schema(schema).csv(path).toDF(*names)
