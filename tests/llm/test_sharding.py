"""Tests that the permutation is bijective and shard assignment is balanced and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewlens.llm.queries import shard_places
from reviewlens.llm.sharding import Permutation, ShardAssigner
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents,
)
from tests.support import create_df, read_records, collect_row_counts


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025, 50_001])
def test_permutation_is_bijective_and_round_trips(size):
    indices = np.arange(size)
    positions = Permutation(size, 7).apply(indices)
    assert (
        sorted(positions)
        == list(indices)
        == list(Permutation(size, 7).invert(positions))
    )


def test_permutation_decorrelates_indices_and_supports_large_domains():
    indices = np.arange(20_000)
    first, second = (Permutation(len(indices), seed).apply(indices) for seed in (0, 1))
    assert (
        abs(np.triu(np.corrcoef([indices, first, second, np.roll(first, 1)]), 1)).max()
        < 0.03
    )
    large_permutation = Permutation(2**62 + 5)
    assert list(large_permutation.invert(large_permutation.apply(indices))) == list(
        indices
    )
    with pytest.raises(ValueError, match="below 5"):
        Permutation(5).apply([5])


def test_shard_positions_are_unique_invertible_and_independent_of_partitioning(
    spark, any_scale
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(99, "hot", "en", "web")] * 1500,
        *((n, "t", None, None) for n in range(300)),
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows)
    assigner = ShardAssigner(docs, 7, seed=3)
    sharded_rows = assigner.in_order().collect()
    assert Counter(row[:4] for row in sharded_rows) == Counter(rows)
    assert [row[-2:] for row in sharded_rows] == sorted(
        (p % 7, p // 7) for p in range(len(rows))
    )
    positions = [row.slot * 7 + row.shard for row in sharded_rows]
    assert list(assigner.permutation.invert(positions)) == [
        row.row_number for row in sharded_rows
    ]
    ids = [row.doc_id for row in sorted(sharded_rows, key=lambda row: row.row_number)]
    assert ids == [None, None, *sorted(ids[2:])]
    assert collect_row_counts(
        ShardAssigner(docs.repartition(11), 7, seed=3).assigned()
    ) == Counter(map(tuple, sharded_rows))


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    ShardAssigner(create_documents(spark, map(str, range(500))), 3).write(
        f"{tmp_path}/shards"
    )
    for shard, n_rows in enumerate([167, 167, 166]):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_shard_places_reports_record_sizes_and_balances_shards(spark, sample_dir):
    result = collect_by_id(shard_places(spark, sample_dir))
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_records(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in result.items()} == expected
    assert sorted(row.slot * 24 + row.shard for row in result.values()) == list(
        range(len(texts))
    )
