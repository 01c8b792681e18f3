"""Skew-aware inequality joins that match each row to later rows with the same key.

The output can be huge even when a key's input is too small for Spark to detect as skewed. Both
sides of a hot key are therefore split into time buckets of ``TILE_ROWS`` rows. Two buckets form a
tile only if they can produce a match, and each pair of rows appears in at most one tile.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.running import RunningSum, with_window_measures
from reviewlens.operators.skew import TILE_ROWS, HotKeys, get_shuffle_partitions
from reviewlens.sources.scratch import materialize


class TimedRows(NamedTuple):
    """A DataFrame and the name of its time column."""

    rows: DataFrame
    time: str


class TiledJoinInputs(NamedTuple):
    """The two sides of a tiled join and their join keys."""

    left: DataFrame
    right: DataFrame
    keys: list[str]


def join_later_rows(
    left: TimedRows, right: TimedRows, keys: Sequence[str]
) -> DataFrame:
    """Join each left row to every strictly later right row with the same key.

    Both sides are read more than once, so they should be materialized.
    """
    is_later = F.col(right.time) > F.col(left.time)
    all_keys_df = left.rows.select(*keys).union(right.rows.select(*keys))
    hot_keys = HotKeys.find(all_keys_df, keys, TILE_ROWS.value_for(all_keys_df))
    if not hot_keys:
        return left.rows.join(right.rows, list(keys)).where(is_later)
    non_hot_df = hot_keys.ordinary(left.rows).join(
        hot_keys.ordinary(right.rows), list(keys)
    )
    tiles = tile_hot_keys(left, right, hot_keys)
    hot_df = tiles.left.join(tiles.right, tiles.keys).select(non_hot_df.columns)
    return non_hot_df.union(hot_df).where(is_later)


def tile_hot_keys(
    left: TimedRows, right: TimedRows, hot_keys: HotKeys
) -> TiledJoinInputs:
    """Replicate each hot-key row to every tile in which it may have a match.

    Left buckets are numbered in ascending time order and right buckets in descending order, so a
    row's matches fall in the other side's lowest-numbered buckets.
    """
    bucket_size = TILE_ROWS.value_for(left.rows)
    keys = list(hot_keys.columns)

    def pack_hot_rows(side: TimedRows, struct_col: str) -> DataFrame:
        timestamped_df = side.rows.dropna(subset=side.time)
        return hot_keys.crowded(timestamped_df).selectExpr(
            *keys, f"{side.time} AS _at", f"struct(*) AS {struct_col}"
        )

    combined_df = pack_hot_rows(left, "_l").unionByName(
        pack_hot_rows(right, "_r"), allowMissingColumns=True
    )
    combined_df = combined_df.selectExpr(
        "*", "int(_l IS NOT NULL) AS _left", "int(_l IS NULL) AS _right"
    )
    running_counts = {
        "_row": RunningSum("_left"),
        "_column": RunningSum("_right", reverse=True),
    }
    # Right rows sort first on timestamp ties, so tied rows are not counted as matches.
    ranked_df = _with_running_sums(
        combined_df, hot_keys, ["_at", "_left"], running_counts
    ).where("_row > 0 AND _column > 0")
    tile_keys = [*keys, *running_counts]

    def replicate_to_tiles(
        struct_col: str, rank_col: str, match_count_col: str
    ) -> DataFrame:
        tiled_df = ranked_df.dropna(subset=struct_col).selectExpr(
            f"{struct_col}.*",
            f"({rank_col} - 1) div {bucket_size} AS {rank_col}",
            f"explode(sequence(0L, ({match_count_col} - 1) div {bucket_size})) AS {match_count_col}",
        )
        return tiled_df.repartition(get_shuffle_partitions(tiled_df), *tile_keys)

    return TiledJoinInputs(
        replicate_to_tiles("_l", "_row", "_column"),
        replicate_to_tiles("_r", "_column", "_row"),
        tile_keys,
    )


def with_time_buckets(
    side: TimedRows, keys: Sequence[str], bucket_size: int
) -> DataFrame:
    """Add ``_strip``, which assigns each key's rows to time buckets of ``bucket_size`` rows."""
    df = side.rows.withColumn("_one", F.lit(1))
    hot_keys = HotKeys.find(df, keys)
    ranked_df = _with_running_sums(
        df, hot_keys, [side.time], {"_rank": RunningSum("_one")}
    )
    return ranked_df.select(
        *side.rows.columns, F.expr(f"(_rank - 1) div {bucket_size}").alias("_strip")
    )


def _with_running_sums(
    df: DataFrame, hot_keys: HotKeys, order: list[str], measures: dict
) -> DataFrame:
    # The generated ID breaks ties. It depends on row order, so materialize it before use.
    indexed_df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    return materialize(
        with_window_measures(indexed_df, hot_keys, [*order, "_serial"], measures)
    )
