"""Test the generic operators against brute-force results, with and without hot keys."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.graph import connected_components, find_roots
from reviewlens.operators.ranking import exact_median, stratified_sample, with_position
from reviewlens.operators.running import (
    NearestNonNull,
    RunningSum,
    with_window_measures,
)
from reviewlens.operators.skew import MAX_BROADCAST_KEYS, HotKeys, KeyFilter, skew_join
from reviewlens.operators.time_joins import TimedRows, join_later_rows, tile_hot_keys
from reviewlens.session import temporary_settings
from tests.support import create_df, get_physical_plan, collect_row_counts


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    return [
        (
            rng.choice([0, None, rng.randint(1, 30)]),
            position,
            rng.choice([None] * 30 + [1, 2, -5]),
        )
        for position in rng.sample(range(-(10**15), 10**15), 900)
    ]


def test_hot_keys_include_null(spark, skewed):
    df = create_df(spark, "key long, place long, value long", skewed)
    detected_keys = HotKeys.find(df, ["key"], threshold=100)
    assert set(collect_row_counts(detected_keys.crowded(df).select("key"))) == {
        (0,),
        (None,),
    }
    assert not HotKeys.find(df, ["key"])


@pytest.mark.parametrize("threshold", [1, 100, 10_000])
def test_window_measures_match_brute_force(spark, skewed, threshold):
    df = create_df(spark, "key long, place long, value long", skewed)
    measures = {
        "sum_before": RunningSum("value"),
        "sum_after": RunningSum("value", reverse=True),
        "before": NearestNonNull("value"),
        "after": NearestNonNull("value", reverse=True),
    }
    expected = Counter()
    for key, position, value in skewed:
        non_null_rows = sorted(
            (p, v) for k, p, v in skewed if k == key and v is not None
        )
        preceding = [v for p, v in reversed(non_null_rows) if p <= position]
        following = [v for p, v in non_null_rows if p >= position]
        sums = [sum(frame) if frame else None for frame in (preceding, following)]
        nearest = [frame[0] if frame else None for frame in (preceding, following)]
        expected[key, position, value, *sums, *nearest] = 1
    detected_keys = HotKeys.find(df, ["key"], threshold)
    assert (
        collect_row_counts(with_window_measures(df, detected_keys, ["place"], measures))
        == expected
    )


def test_hot_key_window_is_split_across_partitions(spark):
    df = spark.range(8000).selectExpr("1 AS key", "id AS place", "1 AS value")
    running_sum_df = with_window_measures(
        df, HotKeys.find(df, ["key"], 100), ["place"], {"n": RunningSum("value")}
    )
    partition_counts_df = running_sum_df.groupBy(F.spark_partition_id()).agg(
        F.count("n").alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] < 2000


def test_tiled_join_emits_each_pair_once_with_bounded_tile_size(spark, hot_keys):
    left_rows = (
        [(0, -1)] * 40 + [(0, n) for n in range(30)] + [(1, 1), (2, 2), (None, 3)]
    )
    right_rows = [(0, n) for n in range(50)] + [(1, 1), (1, 2), (3, 3), (None, 4)]
    join_inputs = [
        TimedRows(create_df(spark, f"key int, {time_column} int", rows), time_column)
        for time_column, rows in (("a", left_rows), ("b", right_rows))
    ]
    expected = Counter(
        (k, a, b)
        for k, a in left_rows
        for j, b in right_rows
        if k == j is not None and b > a
    )
    assert collect_row_counts(join_later_rows(*join_inputs, ["key"])) == expected
    tiles = tile_hot_keys(*join_inputs, HotKeys.find(join_inputs[0].rows, ["key"]))
    pairs_by_tile = tiles.left.join(tiles.right, tiles.keys).groupBy(tiles.keys)
    tile_sizes = pairs_by_tile.agg(
        F.count("*").alias("n"), F.count_if(F.expr("b > a")).alias("passed")
    ).collect()
    assert all(tile.n <= 12 * 12 and tile.passed for tile in tile_sizes)


@pytest.mark.parametrize(
    "key", ["id % 3000", "id div 30"], ids=["interleaved", "together"]
)
def test_thousands_of_hot_keys_are_all_split(spark, hot_keys, key):
    left_df, right_df = (
        spark.range(90_000).selectExpr(f"{key} AS key", t) for t in ("0 AS a", "1 AS b")
    )
    tiles = tile_hot_keys(
        TimedRows(left_df, "a"),
        TimedRows(right_df, "b"),
        HotKeys.find(left_df, ["key"]),
    )
    tile_counts_df = tiles.left.groupBy(tiles.keys).count()
    assert tile_counts_df.agg(F.count("*"), F.max("count")).first() == (3000 * 9, 12)


def test_skew_join_allows_aqe_to_split_skewed_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id < 40000, 0, id) AS key", "id"
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_settings):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("most, broadcast", [(3, True), (2, True), (1, False)])
def test_key_filter_broadcasts_only_within_limit(spark, most, broadcast):
    settings = {
        MAX_BROADCAST_KEYS.key: str(most),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        key_filter = KeyFilter(create_df(spark, "id long", [4, 4, 99]))
        filtered_df = key_filter.restrict(spark.range(10))
        assert filtered_df.collect() == [(4,)]
        assert ("SortMergeJoin" not in get_physical_plan(filtered_df)) == broadcast
        prefiltered_df = key_filter.thin(spark.range(1000))
        assert {(4,), (99,)} <= set(
            collect_row_counts(prefiltered_df)
        ) and "Exchange hash" not in get_physical_plan(prefiltered_df)
        assert prefiltered_df.count() <= (2 if broadcast else 10)


def test_positions_are_consecutive_across_partitions(spark):
    names = [str(n) for n in random.Random(0).sample(range(10**6), 2000)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(create_df(spark, "name string", names), ["name"])
        assert sorted(collect_row_counts(numbered_df)) == list(
            enumerate(sorted(names), start=1)
        )


def test_exact_median(spark, hot_keys):
    rng = random.Random(5)
    groups = {
        size: [rng.randint(0, size) for _ in range(size)]
        for size in (1, 2, 3, 4, 99, 400)
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_median(
        create_df(spark, "key int, value long", rows), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_stratified_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(1003).selectExpr("id", "id >= 1000 AS rare")

    def collect_sample(source_df, seed):
        return set(
            collect_row_counts(stratified_sample(source_df, "rare", "id", 50, seed))
        )

    sample = collect_sample(df, 42)
    assert Counter(rare for _, rare in sample) == {False: 50, True: 3}
    assert 350 < statistics.mean(row_id for row_id, rare in sample if not rare) < 650
    assert collect_sample(df.repartition(5), 42) == sample != collect_sample(df, 43)


def test_find_roots_on_deep_chain_and_wide_star(spark):
    chain_edges = [(node, node - 1) for node in range(1, 700)]
    star_edges = [(node, -1) for node in range(1000, 1300)]
    roots_df = find_roots(
        create_df(spark, "node long, parent long", chain_edges + star_edges)
    )
    expected = [(node, 0, node) for node, _ in chain_edges] + [
        (node, -1, 1) for node, _ in star_edges
    ]
    assert collect_row_counts(roots_df) == Counter(expected)


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    min_node_id = edges_df.agg(F.min(F.least("a", "b"))).first()[0]
    assert connected_components(edges_df).groupBy("component").count().collect() == [
        (min_node_id, 20_000)
    ]


def test_connected_components_on_random_path_cycle_and_star(spark):
    path = random.Random(2).sample(range(300), 300)
    cycle = [400, 403, 401, 402, 400]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:]),
        *((999, n) for n in range(500, 560)),
    ]
    edges += [(403, 400), (600, 600), (601, None)]
    expected = [(n, 0) for n in range(1, 300)] + [(n, 400) for n in (401, 402, 403)]
    expected += [(n, 500) for n in (*range(501, 560), 999)]
    assert collect_row_counts(
        connected_components(create_df(spark, "a long, b long", edges))
    ) == Counter(expected)
