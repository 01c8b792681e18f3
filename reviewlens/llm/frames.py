"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reviewlens.llm.tokens import iter_text_slices
from reviewlens.operators.skew import get_shuffle_partitions

BROADCAST_BYTES_CONF = "spark.reviewlens.llm.broadcastBytes"
_COPIES_PER_ARRAY = 1024
_INPUT_PREFIX = "_input"


def text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def stash_input_columns(df: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Add working columns computed from the input, and rename input columns to avoid collisions."""
    stashed_names = (
        f"{_INPUT_PREFIX}{i}_{name.encode().hex()}" for i, name in enumerate(df.columns)
    )
    return df.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def get_stashed_columns(df: DataFrame) -> list[str]:
    """Return the columns renamed by ``stash_input_columns``."""
    return [name for name in df.columns if name.startswith(_INPUT_PREFIX)]


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``stash_input_columns`` and append ``result_cols``, replacing inputs of the same name."""
    replaced_names = {name.lower() for name in result_cols}
    original_names = {
        stashed: bytes.fromhex(stashed.rpartition("_")[2]).decode()
        for stashed in get_stashed_columns(df)
    }
    renames = {
        stashed: name
        for stashed, name in original_names.items()
        if name.lower() not in replaced_names
    }
    return df.select(*renames, *result_cols).toDF(*renames.values(), *result_cols)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of about 1 MB, never splitting a text."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [func(chunk).cast(arrow_type) for chunk in iter_text_slices(texts)]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Marked nondeterministic only so the optimizer does not rerun it in every filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast size limit, in bytes, configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(16 << 20)))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if a materialized table's estimated size fits ``BROADCAST_BYTES_CONF``.

    Larger tables use a shuffle join, where adaptive query execution splits skewed keys.
    """
    n_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if n_bytes <= broadcast_limit(df) else df


def replicate_rows(df: DataFrame, count_col: str, index: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index``, using bounded-size arrays."""
    step = _COPIES_PER_ARRAY
    last_index = F.col(count_col).cast("long") - 1
    chunks_df = df.where(last_index >= 0).withColumn(
        index, F.explode(F.sequence(F.lit(0).cast("long"), last_index, F.lit(step)))
    )
    return chunks_df.withColumn(
        index,
        F.explode(F.sequence(index, F.least(F.col(index) + step - 1, last_index))),
    )


def sort_by_fraction(df: DataFrame, fraction: Column, *order: str) -> DataFrame:
    """Sort globally by ``order``, given a ``fraction`` rising uniformly from 0 to 1 in that order.

    Unlike ``orderBy``, this avoids an extra evaluation of the input to sample range bounds.
    """
    n_partitions = get_shuffle_partitions(df)
    partition_id = F.least(
        F.floor(fraction * n_partitions), F.lit(n_partitions - 1)
    ).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(*order)
