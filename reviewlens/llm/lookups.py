"""Corpus-wide token counts, and token lookups against a table too large to broadcast.

Exploding texts into one row per token would shuffle many times the corpus size and skew every
occurrence of a common token onto one task. Instead, documents are hashed into blocks of a few
megabytes. Each block requests its distinct keys once, in one packed row per shard of the key space,
and receives the values in the same order. Block and shard sizes stay constant as the corpus grows.
Only the rows shrink, down to one key each, which is what a plain join on those keys would shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.llm.frames import text_column
from reviewlens.llm.tokens import (
    Ragged,
    lengths_to_offsets,
    distinct,
    run_starts,
    iter_text_slices,
    utf8_bytes,
)
from reviewlens.operators.skew import get_shuffle_partitions

BLOCK_BYTES_CONF = "spark.reviewlens.llm.blockBytes"
_KEYS_PER_FLUSH = 1_500_000
_ROW_BYTES = 64
_REQUEST_SCHEMA = "block int, shard int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block int, shard int, values binary"

KeyExtractor = Callable[[pa.StringArray], Ragged]
KeyCounts = tuple[np.ndarray, np.ndarray]


class Lookup(NamedTuple):
    """A key extractor and the responses for each block; the low ``ignored_bits`` are not matched."""

    keys_of: KeyExtractor
    ignored_bits: int
    answers: DataFrame


class LookupResult(NamedTuple):
    """The keys extracted from a batch of texts, and the value looked up for each key."""

    keys: Ragged
    values: np.ndarray


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` in the ``text`` column, using map-side aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[KeyCounts] = []
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            buffer.append(np.unique(extract_keys(texts).values, return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > _KEYS_PER_FLUSH:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > _KEYS_PER_FLUSH // 2:
                    yield pa.record_batch(list(buffer.pop()), ["key", "count"])
        if buffer:
            yield pa.record_batch(list(_merge_counts(buffer)), ["key", "count"])

    partial_counts = docs.select(text_column().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


class DocumentBlocks:
    """Documents (``doc_id``, ``text``) hash-partitioned into blocks sized by ``BLOCK_BYTES_CONF``.

    Keys and values are non-negative integers. Texts are shuffled once regardless of the number of
    lookups. Block assignment depends only on row content, so tasks are safe to retry.
    """

    def __init__(self, docs: DataFrame) -> None:
        spark = docs.sparkSession
        df = docs.select("doc_id", text_column().alias("text"))
        n_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        min_blocks = math.ceil(
            n_bytes / int(spark.conf.get(BLOCK_BYTES_CONF, str(8 << 20)))
        )
        # The block count is also the shard count; an odd modulus spreads byte-packed keys evenly.
        self._count = max(min_blocks, spark.sparkContext.defaultParallelism) | 1
        self._n_tasks = min(self._count, get_shuffle_partitions(docs))
        block_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(self._count)).cast(
            "int"
        )
        self._rows = df.withColumn("text_hash", F.xxhash64("text")).withColumn(
            "block", block_id
        )

    def frequencies(self, extract_hashes: KeyExtractor) -> Lookup:
        """Build a lookup of each 63-bit hash's corpus frequency, which may rarely overcount.

        Hashes are truncated to 32 bits within a shard, which halves the shuffle size. About one in
        3,000 then collides and shares a count with another; equal hashes always get equal counts.
        """
        ignored_bits = max(0, 31 - self._count.bit_length())

        def sum_shard_counts(requests: pa.Table) -> pa.Table:
            keys = _decode_request_keys(requests)
            counts = _decode_varints(requests["counts"]).values
            codes, _ = pd.factorize(keys.values)
            return _build_responses(
                requests, keys, np.bincount(codes, counts).astype(np.int64)[codes]
            )

        by_shard = self._by(
            "shard", self._requests(extract_hashes, ignored_bits, counted=True)
        )
        return Lookup(
            extract_hashes,
            ignored_bits,
            by_shard.applyInArrow(sum_shard_counts, _RESPONSE_SCHEMA),
        )

    def values(
        self,
        extract_keys: KeyExtractor,
        compute_values: Callable[[DataFrame], DataFrame],
    ) -> Lookup:
        """Build a lookup of the ``value`` that ``compute_values`` adds to each distinct ``key``."""
        n_shards = self._count

        def get_distinct_keys(requests: pa.Table) -> pa.Table:
            shard = requests["shard"][0].as_py()
            return pa.table(
                {
                    "key": distinct(_decode_request_keys(requests).values) * n_shards
                    + shard
                }
            )

        def look_up_values(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            keys = _decode_request_keys(requests)
            indices = pd.Index(shard_table["key"].to_numpy() // n_shards).get_indexer(
                keys.values
            )
            return _build_responses(
                requests, keys, shard_table["value"].to_numpy()[indices]
            )

        by_shard = self._by("shard", self._requests(extract_keys, 0, counted=False))
        values_df = compute_values(by_shard.applyInArrow(get_distinct_keys, "key long"))
        values_df = values_df.select(
            "key", "value", (F.col("key") % n_shards).cast("int").alias("home")
        )
        responses = by_shard.cogroup(self._by("home", values_df)).applyInArrow(
            look_up_values, _RESPONSE_SCHEMA
        )
        return Lookup(extract_keys, 0, responses)

    def apply(
        self, compute_columns: Callable[..., Mapping], ddl: str, *lookups: Lookup
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and the output of ``compute_columns`` for each document.

        ``compute_columns`` is called per batch of texts, with one ``LookupResult`` per lookup.
        """
        n_shards = self._count
        result_schema = StructType.fromDDL(ddl)
        arrow_schema = to_arrow_schema(result_schema)
        key_specs = [(lookup.keys_of, lookup.ignored_bits) for lookup in lookups]

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            streams = [
                _iter_lookup_results(
                    block,
                    responses.filter(responses["lookup"].to_numpy() == i),
                    n_shards,
                    *spec,
                )
                for i, spec in enumerate(key_specs)
            ]
            output = pa.concat_tables(
                pa.table(dict(compute_columns(*results)), arrow_schema)
                for results in zip(*streams)
            )
            return output.add_column(0, "text_hash", block["text_hash"]).add_column(
                0, "doc_id", block["doc_id"]
            )

        responses = lookups[0].answers.withColumn("lookup", F.lit(0))
        for i, lookup in enumerate(lookups[1:], 1):
            responses = responses.union(lookup.answers.withColumn("lookup", F.lit(i)))
        responses = self._by("asker", responses.withColumnRenamed("block", "asker"))
        schema = StructType(
            [*self._rows.select("doc_id", "text_hash").schema, *result_schema]
        )
        return (
            self._by("block", self._rows)
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )

    def _by(self, id_col: str, df: DataFrame) -> GroupedData:
        """Group by block or shard ID, assigning IDs to tasks round-robin to avoid hash skew."""
        return df.repartitionById(self._n_tasks, id_col).groupBy(id_col)

    def _requests(
        self, extract_keys: KeyExtractor, ignored_bits: int, counted: bool
    ) -> DataFrame:
        n_shards = self._count
        arrow_schema = to_arrow_schema(StructType.fromDDL(_REQUEST_SCHEMA))

        def build_requests(block: pa.Table) -> pa.Table:
            keys, counts = _merge_counts(
                np.unique(
                    extract_keys(texts).values >> ignored_bits, return_counts=True
                )
                for texts in iter_text_slices(block["text"])
            )
            order = _argsort_by_shard(keys, n_shards)
            (keys, shards), counts = np.divmod(keys[order], n_shards), counts[order]
            starts = np.flatnonzero(run_starts(shards))
            bounds = np.append(starts, len(keys))
            deltas = np.diff(keys, prepend=0)
            deltas[starts] = keys[starts]
            columns = {
                "block": np.full(len(starts), block["block"][0].as_py()),
                "shard": shards[starts],
                "keys": _encode_varints(Ragged(deltas, bounds)),
                "counts": (
                    _encode_varints(Ragged(counts, bounds))
                    if counted
                    else pa.nulls(len(starts))
                ),
            }
            return pa.table(columns, arrow_schema)

        # Use fresh attribute IDs so Spark doesn't flag the later cogroup as an ambiguous self-join.
        df = self._rows.toDF(*self._rows.columns)
        return self._by("block", df).applyInArrow(build_requests, _REQUEST_SCHEMA)


def _iter_lookup_results(
    block: pa.Table,
    responses: pa.Table,
    n_shards: int,
    extract_keys: KeyExtractor,
    ignored_bits: int,
) -> Iterator[LookupResult]:
    batches = [extract_keys(texts) for texts in iter_text_slices(block["text"])]
    keys = distinct(
        np.concatenate([distinct(batch.values >> ignored_bits) for batch in batches])
    )
    index = pd.Index(keys[_argsort_by_shard(keys, n_shards)])
    values = _decode_varints(responses.sort_by("shard")["values"]).values
    for batch in batches:
        yield LookupResult(
            batch, values[index.get_indexer(batch.values >> ignored_bits)]
        )


def _merge_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_starts(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _argsort_by_shard(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return np.argsort(
        (keys % n_shards).astype(np.min_scalar_type(n_shards)), kind="stable"
    )


def _decode_request_keys(requests: pa.Table) -> Ragged:
    """Decode each request's delta-encoded keys; any overflow in the prefix sums cancels out."""
    deltas = _decode_varints(requests["keys"])
    sums = lengths_to_offsets(deltas.values)
    return Ragged(
        sums[1:] - np.repeat(sums[deltas.bounds[:-1]], deltas.lengths()), deltas.bounds
    )


def _build_responses(requests: pa.Table, keys: Ragged, values: np.ndarray) -> pa.Table:
    encoded = _encode_varints(Ragged(values, keys.bounds))
    return requests.select(["block", "shard"]).append_column("values", encoded)


def _encode_varints(numbers: Ragged) -> pa.BinaryArray:
    """Encode each list as LEB128 varints: seven data bits and one continuation bit per byte."""
    remaining, bounds = numbers
    width = max(1, math.ceil(int(remaining.max(initial=0)).bit_length() / 7))
    encoded = np.empty((width, len(remaining)), np.uint8)
    is_used = np.ones((width + 1, len(remaining)), bool)
    for byte_index in range(width):
        encoded[byte_index], remaining = remaining & 127, remaining >> 7
        is_used[byte_index + 1] = remaining > 0
    encoded |= is_used[1:].view(np.uint8) << 7
    offsets = lengths_to_offsets(is_used[:-1].sum(axis=0, dtype=np.uint8))[
        bounds
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded.T[is_used[:-1].T])]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _decode_varints(encoded: pa.ChunkedArray) -> Ragged:
    data, offsets = utf8_bytes(encoded.cast(pa.binary()).combine_chunks())
    ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for lookback in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > lookback)
        numbers[pending] = numbers[pending] << 7 | data[ends[pending] - lookback] & 127
    return Ragged(numbers, np.searchsorted(ends, offsets))
