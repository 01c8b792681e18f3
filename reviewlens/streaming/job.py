"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reviewlens.session import temporary_settings
from reviewlens.sources.conform import first_present_column, with_sentinel_defaults
from reviewlens.sources.schemas import TABLES

# State never expires, so keep it off the heap in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder, conformed to the table's declared schema.

    Each file may use any of a column's aliases. If a file is missing a column that the query needs,
    the query fails with an error naming the file and the column. Types that differ from the
    declared schema are cast only if the files present at startup use them.
    """
    spec = TABLES[table]
    schema = StructType.fromDDL(spec.ddl)
    aliases = {**spec.optional, **spec.required}
    source_names = {
        field.name: aliases.get(field.name, (field.name,)) for field in schema
    }
    input_files = spark.read.schema(schema).parquet(landing_dir).inputFiles()
    file_types = (
        {f.name: f.dataType for f in spark.read.parquet(input_files[0]).schema}
        if input_files
        else {}
    )
    read_types = {
        name: file_types.get(name, f.dataType)
        for f in schema
        for name in source_names[f.name]
    }
    reader = spark.readStream.schema(with_sentinel_defaults(read_types))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    columns = (
        first_present_column(source_names[f.name], read_types, f.dataType).alias(f.name)
        for f in schema
    )
    return reader.parquet(landing_dir).select(*columns)


def make_stateful_batch_writer(
    write_fn: Callable[[DataFrame, int], bool],
) -> Callable[[DataFrame, int], None]:
    """Wrap an idempotent table write as a ``foreachBatch`` function for a stateful query.

    Spark commits a batch's state only if the batch is computed, so a replayed batch that the table
    already contains is still evaluated, using the noop sink.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_fn(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return write_batch


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs that maintain a result table in ``folder``.

    With an ``interval`` such as ``"1 minute"`` the query runs until stopped. Without one it
    processes the available data and exits, which suits scheduled runs. ``partitions`` overrides the
    session's shuffle partition count; Spark pins it in the checkpoint on the first start.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    partitions: int | None = None

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The query copies the session config on start, so the settings can be restored afterwards.
        with temporary_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )
