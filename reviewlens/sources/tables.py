"""Read source tables, each stored as a ``<name>.parquet`` file or directory under one root."""

from collections.abc import Callable
from functools import cache, lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.sources import files
from reviewlens.sources.conform import conform_columns, conform_types, with_file_order
from reviewlens.sources.schemas import EMPTY_IF_ABSENT, TABLES
from reviewlens.sources.versions import VersionedFolder


class CachedLoad(NamedTuple):
    """The result of a cached read: the DataFrame and its origin (``cache`` or ``source``)."""

    rows: DataFrame
    origin: str


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, caching the schema until the data changes to avoid a schema inference job."""
    if fingerprint := files.fingerprint(spark, path):
        return spark.read.schema(_read_stored_schema(spark, path, fingerprint)).parquet(
            path
        )
    return spark.read.parquet(path)


def create_empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return spark.range(0).select(F.inline(F.lit(None).cast(f"array<struct<{ddl}>>")))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as stored, without conforming its schema."""
    paths = [f"{data_dir}/{stem}.parquet" for stem in (name, *TABLES[name].other_names)]
    for path in paths:
        if files.exists(spark, path):
            return read_parquet(spark, path)
    if name in EMPTY_IF_ABSENT:
        return create_empty_table(spark, TABLES[name].ddl)
    raise FileNotFoundError(f"The table {name} is at none of {paths}")


def read_cached(
    spark: SparkSession, cache_dir: str, loader: Callable[[], DataFrame]
) -> CachedLoad:
    """Read a table through a persistent cache, populating it if there is no committed copy.

    On a cache hit, ``loader`` is not called. Cached copies never expire.
    """
    cache_folder = VersionedFolder(spark, cache_dir)
    if cached_path := cache_folder.current():
        return CachedLoad(read_parquet(spark, cached_path), "cache")
    df = loader()
    cached_path = cache_folder.replace(df.write.parquet)
    return CachedLoad(spark.read.schema(df.schema).parquet(cached_path), "source")


def read_table(
    spark: SparkSession, data_dir: str, name: str, cache_dir: str | None = None
) -> DataFrame:
    """Read a source table with canonical column names and types, cached in ``cache_dir`` if given.

    If the timeline table has no ``seq`` column, it is derived from file and row order.
    """
    if cache_dir is not None:
        loader = partial(read_table, spark, data_dir, name)
        return read_cached(spark, f"{cache_dir}/{name}", loader).rows
    spec = TABLES[name]
    df = read_raw_table(spark, data_dir, name)
    if spec.identity == ("seq",) and "seq" not in df.columns:
        df = with_file_order(df, "seq")
    renamed = conform_columns(df, spec.required, spec.optional, f"the table {name}")
    return conform_types(renamed, _get_declared_schema(name))


@cache
def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLES[name].ddl)


@lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, path: str, fingerprint: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema
