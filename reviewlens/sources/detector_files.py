"""Read refactoring detector output, stored as one JSON document per file."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.documents import DOCUMENT_SCHEMA, parse_json_strict
from reviewlens.sources import files
from reviewlens.sources.schemas import TABLES
from reviewlens.sources.tables import create_empty_table

# Files can be large, so limit how many a task holds in memory at once.
_FILES_PER_BATCH = 256

# File name patterns for each kind of detector output. Other files are ignored.
FILE_KINDS = {
    "pr": r"(?s)\Apr_.*\.json\z",
    "commit": r"(?s)\Acommit_.*\.json\z",
    "checkpoint": r"(checkpoint.*|results)\.json\z",
}


def pr_file_name(full_name: Column | str, pr_number: Column | str) -> Column:
    """Build the file name of a PR-level detector result."""
    repo_slug = F.translate(full_name, "/", "_")
    return F.concat(F.lit("pr_"), repo_slug, F.lit("_"), pr_number, F.lit(".json"))


def read_detector_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``name``, ``kind`` and ``content`` of each result and checkpoint file in ``folder``.

    ``content`` is null for empty or non-UTF-8 files. A missing directory yields no rows.
    """
    if not files.exists(spark, folder):
        return create_empty_table(spark, "name string, content string, kind string")
    folder_uri = files.to_arrow_uri(spark, folder)

    def list_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
        entries = fs.get_file_info(pyarrow.fs.FileSelector(root))
        names = [entry.base_name for entry in entries if entry.size == 0]
        yield pa.record_batch({"name": pa.array(names, pa.string())})

    scanned_files = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.json")
        .select(
            F.substring_index("path", "/", -1).alias("name"),
            F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
        )
    )
    # Spark file scans skip empty files, so list them separately.
    empty_files = spark.range(1, numPartitions=1).mapInArrow(
        list_empty_files, "name string"
    )
    kinds = (
        F.when(F.col("name").rlike(pattern), kind)
        for kind, pattern in FILE_KINDS.items()
    )
    all_files = scanned_files.unionByName(empty_files, allowMissingColumns=True)
    return all_files.withColumn("kind", F.coalesce(*kinds)).dropna(subset="kind")


def read_documents(df: DataFrame, folder: str, file_name: Column) -> DataFrame:
    """Read the file referenced by each row, adding ``status`` and the parsed ``document``.

    ``status`` is ``ok``, ``corrupt`` or ``missing``; bad files do not fail the job. Executors open
    the files directly by name, because a Spark file scan would first list the whole directory on
    one node and cannot distinguish an empty file from a missing one.
    """
    folder_uri = files.to_arrow_uri(df.sparkSession, folder)

    def with_file_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder_uri)

        def read_bytes(name: str) -> bytes | None:
            try:
                with fs.open_input_stream(f"{root}/{name}") as stream:
                    return stream.readall()
            except FileNotFoundError:
                return None

        for batch in batches:
            for chunk in pa.table(batch).to_batches(_FILES_PER_BATCH):
                contents = map(read_bytes, chunk["_name"].to_pylist())
                yield chunk.append_column("_bytes", pa.array(contents, pa.binary()))

    manifest = df.withColumn("_name", file_name)
    status = (
        F.when(F.col("_bytes").isNull(), "missing")
        .when(F.col("document").isNull(), "corrupt")
        .otherwise("ok")
    )
    text = F.try_validate_utf8(F.col("_bytes").cast("string"))
    return (
        manifest.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(with_file_bytes, f"{manifest.schema.toDDL()}, _bytes binary")
        .withColumn("_text", text)
        .withColumn("document", parse_json_strict("_text", DOCUMENT_SCHEMA))
        .select(*df.columns, status.alias("status"), "document")
    )


def read_checkpoint_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a checkpoint file or directory as ``detector_checkpoints`` (empty if it is missing)."""
    if not files.exists(spark, path):
        return create_empty_table(spark, TABLES["detector_checkpoints"].ddl)
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("checkpoint_id"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("content"),
    )
