"""Materialize intermediate data to shared storage so it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    Only local mode falls back to a temporary directory, as remote executors could not access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reviewlens-")
    if not (sc.getCheckpointDir() or "").startswith(
        files.qualify_path(spark, checkpoint_dir)
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reviewlens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize as Parquet, giving Spark size statistics, splittable files and column pruning.

    Loops must use this instead of ``materialize``. A checkpoint inherits its plan's size estimate,
    and joins multiply estimates, so over many iterations they grow to millions of digits and query
    planning stalls.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
