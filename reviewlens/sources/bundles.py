"""Publish a set of named tables as a single bundle that later runs replace atomically."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from reviewlens.functions.text import named, spreadsheet_text
from reviewlens.session import run_concurrently
from reviewlens.sources.csv import read_typed_csv, write_csv
from reviewlens.sources.tables import read_parquet
from reviewlens.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20
_WRITERS = {"parquet": lambda df, path: df.write.parquet(path), "csv": write_csv}

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Bundle:
    """A newly published bundle, with each table stored in a subdirectory named after it."""

    spark: SparkSession
    path: str
    file_format: str
    schemas: Mapping[str, StructType]

    def read(self, name: str) -> DataFrame:
        """Read the named table back from storage."""
        schema = self.schemas[name]
        path = f"{self.path}/{name}"
        if self.file_format == "parquet":
            return self.spark.read.schema(schema).parquet(path)
        return read_typed_csv(self.spark, path, schema)

    def log(self, *names: str) -> None:
        """Log the first rows of each named summary table."""
        if log.isEnabledFor(logging.INFO):
            for name in names:
                records = [
                    row.asDict() for row in self.read(name).take(_MAX_LOGGED_ROWS)
                ]
                log.info("%s: %s", name, records)


def publish_bundle(
    tables: Tables,
    folder: str,
    file_format: str = "parquet",
    summaries: Callable[[Bundle], Tables] | None = None,
) -> Bundle:
    """Write the tables concurrently, then atomically replace the previous bundle in ``folder``.

    ``summaries`` derives additional tables for the bundle from those already written.
    """
    spark = next(iter(tables.values())).sparkSession
    write, schemas = _WRITERS[file_format], {}

    def write_tables(dfs: Tables, path: str) -> None:
        writes = {
            name: partial(write, df, f"{path}/{name}") for name, df in dfs.items()
        }
        run_concurrently(spark, writes)
        schemas.update({name: df.schema for name, df in dfs.items()})

    def write_all(path: str) -> None:
        write_tables(tables, path)
        if summaries:
            write_tables(
                summaries(Bundle(spark, path, file_format, dict(schemas))), path
            )

    path = VersionedFolder(spark, folder).replace(write_all)
    log.info("Published %s in %s", ", ".join(schemas), path)
    return Bundle(spark, path, file_format, schemas)


def get_published_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the named table in the current bundle under ``folder``."""
    bundle_path = VersionedFolder(spark, folder).current()
    if bundle_path is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return f"{bundle_path}/{name}"


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the current bundle under ``folder``."""
    return read_parquet(spark, get_published_path(spark, folder, name))


def sanitize_for_spreadsheet(df: DataFrame) -> DataFrame:
    """Sanitize all string columns for spreadsheet compatibility."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: spreadsheet_text(named(name)) for name in string_cols})
