"""Parquet tables with atomic, idempotent appends and upserts.

Each write stores only its own rows, so its cost does not grow with the table. Writes have sequence
numbers: reusing one, as when a stream replays a micro-batch after a restart, is a no-op.

With ``sorted_by``, every file is sorted by that column and compacted versions are range-partitioned
on it. Reads through ``KeyFilter.seek`` then scan only the Parquet pages with the requested keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import create_empty_table
from reviewlens.sources.versions import Version, VersionedFolder

# Number of writes compacted into one version. Compacted versions are merged at the same fan-in.
COMPACTION_FAN_IN = 16
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class _StoredTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, sorted_by: str | None = None
    ):
        self.spark = spark
        self._sorted_by = sorted_by
        self.folder = VersionedFolder(spark, path)
        self._schema = f"{schema}, _write long"

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table, applying the optional ``key_filter`` before merging versions."""
        versions = self.folder.live()
        df = self._scan(versions)
        return self._resolve(key_filter(df) if key_filter else df, len(versions)).drop(
            "_write"
        )

    def _write(self, df: DataFrame, number: int | None) -> bool:
        next_number = self.folder.next_number()
        number = next_number if number is None else number
        if number < next_number:
            return False
        numbered = df.withColumn("_write", F.lit(number).cast("long"))
        self._commit(numbered, number, number)
        self._compact(number)
        return True

    def _compact(self, number: int) -> None:
        span = 1
        while (number + 1) % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        if span > 1:
            first = number + 1 - span
            recent_versions = [
                version for version in self.folder.live() if version.first >= first
            ]
            merged = self._resolve(self._scan(recent_versions), len(recent_versions))
            if self._sorted_by:
                # Salt with a row hash so that a hot key can span several range partitions.
                merged = merged.repartitionByRange(
                    self._sorted_by, F.xxhash64(*merged.columns)
                )
            self._commit(
                merged if self._sorted_by else merged.hint("rebalance"), first, number
            )

    def _commit(self, df: DataFrame, first: int, last: int) -> None:
        writer = df.write
        if self._sorted_by:
            writer = df.sortWithinPartitions(self._sorted_by).write.options(
                **_PARQUET_PAGE_OPTIONS
            )
        self.folder.commit(writer.parquet, first, last)

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_empty_table(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*(v.path for v in versions))

    def _resolve(self, df: DataFrame, n_versions: int) -> DataFrame:
        """Merge rows across versions. The base implementation keeps all rows."""
        return df


class AppendTable(_StoredTable):
    """An append-only table."""

    def append(self, df: DataFrame, number: int | None = None) -> bool:
        """Append rows. Return False without writing if ``number`` was already committed."""
        return self._write(df, number)

    def rows_of_write(self, number: int) -> DataFrame:
        """Return the rows appended by the write with the given sequence number."""
        matching_versions = [
            v for v in self.folder.live() if v.first <= number <= v.last
        ]
        return (
            self._scan(matching_versions)
            .where(F.col("_write") == number)
            .drop("_write")
        )


class KeyedTable(_StoredTable):
    """A table deduplicated by key, keeping the highest ``precedence`` and then the latest write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema, sorted_by)
        self.keys = list(keys)
        self._order = [*precedence, "_write"]

    def upsert(self, df: DataFrame, number: int | None = None) -> bool:
        """Upsert rows, at most one per key. Return False if ``number`` was already committed."""
        return self._write(df, number)

    def _resolve(self, df: DataFrame, n_versions: int) -> DataFrame:
        if n_versions < 2:
            return df
        # A key has at most one row per version, so no window partition can grow large.
        window = Window.partitionBy(*self.keys).orderBy(*map(F.desc, self._order))
        ranked = df.withColumn("_rank", F.row_number().over(window))
        return ranked.where("_rank = 1").drop("_rank")
