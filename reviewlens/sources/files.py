"""File system operations not provided by Spark's readers and writers. None of them delete data."""

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HADOOP_S3_SCHEME_PATTERN = "^s3[an]:"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a path's modification time and size for change detection, or None if unavailable."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    modified_at = status.getModificationTime()
    return (modified_at, status.getLen()) if modified_at or status.isFile() else None


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string; a Py4J call per entry would be far slower.
    jvm = spark._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.split("\n") if path]


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to the equivalent PyArrow file system URI."""
    return re.sub(
        _HADOOP_S3_SCHEME_PATTERN, "s3:", quote(qualify_path(spark, path), safe=":/@")
    )


def list_file_uris(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """List the ``uri`` of each file Spark would read at ``path``, balanced across tasks by size."""
    listing = spark.read.format("binaryFile").load(path, **options)
    return listing.select(
        F.regexp_replace("_metadata.file_path", _HADOOP_S3_SCHEME_PATTERN, "s3:").alias(
            "uri"
        )
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
