"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers."""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import (
    get_stashed_columns,
    replicate_rows,
    restore_input_columns,
    stash_input_columns,
    sort_by_fraction,
)
from reviewlens.llm.tokens import splitmix64
from reviewlens.sources.scratch import materialize_as_table

_FEISTEL_ROUNDS = 8
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Permutation(NamedTuple):
    """A seeded permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range results
    are permuted again (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, range(_FEISTEL_ROUNDS))

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, range(_FEISTEL_ROUNDS)[::-1])

    def _walk(self, indices: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only numbers from 0 and below {self.size} can be permuted"
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        round_keys = [
            np.uint64(xxhash.xxh3_64_intdigest(b"%d/%d" % (self.seed, n)))
            for n in rounds
        ]
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ splitmix64(right + key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


class ShardAssigner:
    """Assigns rows to ``n_shards`` shards whose row counts differ by at most one.

    Rows are numbered from 0 in ``doc_id`` order, with nulls first and ties broken by a digest of
    the whole row. The row at position ``p`` of the ``permutation`` gets shard ``p % n_shards`` and
    slot ``p // n_shards``, so a loader can map between row numbers and (shard, slot) pairs. The
    result depends on the row contents and the seed, not on input order or partitioning.

    Every row gets a unique (shard, slot) pair regardless of its text, including duplicate and
    all-null rows. Empty input yields empty output.
    """

    def __init__(self, docs: DataFrame, n_shards: int, seed: int = 0) -> None:
        if n_shards < 1:
            raise ValueError("There must be at least one shard")
        self.n_shards = n_shards
        df = stash_input_columns(docs, doc_id="doc_id")
        digest = F.unhex(
            F.sha2(
                F.to_json(F.struct(*get_stashed_columns(df)), _TIMESTAMP_OPTIONS), 256
            )
        )
        # Use explode: a plain alias over renamed columns would create 2 ** n optimizer constraints.
        self._rows = df.withColumn("digest", F.explode(F.array(digest)))
        self._numbers, n_rows = _compute_row_offsets(
            self._rows.groupBy("doc_id", "digest").count()
        )
        self.permutation = Permutation(n_rows, seed)

    def assigned(self) -> DataFrame:
        """Return the rows with ``row_number``, ``shard`` and ``slot``, in no particular order.

        Rows are deduplicated for the shuffle and replicated afterward, so duplicates cause no skew.
        """
        permutation = self.permutation

        @F.arrow_udf("long")
        def permute(row_numbers: pa.Array) -> pa.Array:
            return pa.array(permutation.apply(row_numbers.to_numpy()))

        deduplicated_df = self._rows.select(
            "digest", *get_stashed_columns(self._rows)
        ).dropDuplicates(["digest"])
        replicated_df = replicate_rows(
            deduplicated_df.join(self._numbers, "digest"), "count", "copy"
        )
        numbered_df = replicated_df.selectExpr("*", "first_number + copy AS row_number")
        assigned_df = numbered_df.withColumn(
            "position", permute("row_number")
        ).selectExpr(
            "*",
            f"int(position % {self.n_shards}) AS shard",
            f"position div {self.n_shards} AS slot",
        )
        return restore_input_columns(assigned_df, "row_number", "shard", "slot")

    def in_order(self) -> DataFrame:
        """Return ``assigned`` rows sorted by shard and slot; a large shard spans multiple tasks."""
        n_slots = self.permutation.size // self.n_shards + 1
        fraction = (F.col("shard") + F.col("slot") / n_slots) / self.n_shards
        return sort_by_fraction(self.assigned(), fraction, "shard", "slot")

    def write(self, output_dir: str) -> None:
        """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
        self.in_order().write.partitionBy("shard").parquet(output_dir)


def _compute_row_offsets(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct row's starting row number (``first_number``) and the total row count.

    Range partitions are materialized before counting because their bounds are randomly sampled.
    """
    partitioned_df = counts.repartitionByRange("doc_id", "digest")
    partitioned_df = materialize_as_table(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    offsets, n_rows = [], 0
    for partition_id, size in sorted(
        partitioned_df.groupBy("range").sum("count").collect()
    ):
        offsets += [n_rows] * (partition_id + 1 - len(offsets))
        n_rows += size
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<long>"), F.col("range")
    )
    running_total = F.sum("count").over(
        Window.partitionBy("range").orderBy("doc_id", "digest")
    )
    first_number = (partition_offset + running_total - F.col("count")).alias(
        "first_number"
    )
    return partitioned_df.select("digest", "count", first_number), n_rows
