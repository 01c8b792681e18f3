"""Tests that source mixing follows the Poisson distribution and matches the target weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.mixing import mix_sources, repetition_rates
from reviewlens.llm.queries import source_mix
from tests.llm.corpus import collect_by_id, create_documents
from tests.support import create_df, get_physical_plan, collect_row_counts

RATE_SCHEMA = "source string, rate double"


@pytest.fixture
def skewed(spark):
    source_expr = "if(id % 20 < 16, 'web', decode(id % 20, 16, 'a.b', 17, 'spam'))"
    return spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 7)) AS text", f"{source_expr} AS source"
    )


def test_mix_matches_target_weights_and_size(skewed, any_scale):
    rates = repetition_rates(
        skewed, {"web": 5, "a.b": 3, None: 2, "absent": 9}, epochs=2
    )
    size_expr = F.sum(F.length("text") + 1)
    total_size = skewed.agg(size_expr).first()[0]
    relative_sizes = dict(
        mix_sources(skewed, rates)
        .groupBy("source")
        .agg(size_expr / total_size)
        .collect()
    )
    assert relative_sizes == pytest.approx(
        {"web": 1.0, "a.b": 0.6, None: 0.4}, rel=0.03
    )


def test_rates_upsample_small_sources_by_default_and_reject_invalid_weights(spark):
    docs = create_documents(spark, ["a" * 99] * 9).union(
        create_documents(spark, ["a" * 99], source=None)
    )
    rates = {
        source: row.rate
        for source, row in collect_by_id(repetition_rates(docs), "source").items()
    }
    assert rates == pytest.approx({"web": 0.75 / 0.9, None: 0.25 / 0.1})
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(docs, {"web": -1})
    with pytest.raises(ValueError, match="No source"):
        repetition_rates(docs, {"misspelt": 1})


@pytest.mark.parametrize("rate", [0.05, 2.5, 1500.0])
def test_copy_counts_match_poisson_inverse_cdf(spark, rate):
    docs = create_documents(spark, ["text"] * 200)
    hashes = dict(
        docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    )

    def inverse_cdf(probability):
        k = 0
        while (
            probability := probability
            - math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        ) >= 0:
            k += 1
        return k

    expected = {
        doc_id: inverse_cdf((doc_hash % 2**64 >> 11) / 2**53)
        for doc_id, doc_hash in hashes.items()
    }
    mixed_df = mix_sources(docs, create_df(spark, RATE_SCHEMA, [("web", rate)]))
    assert Counter(dict(mixed_df.groupBy("doc_id").count().collect())) == Counter(
        expected
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(skewed, any_scale):
    docs = skewed.where("doc_id < 2000")
    rates = repetition_rates(docs)
    baseline = mix_sources(docs, rates).collect()
    assert baseline == sorted(baseline, key=lambda row: row.shuffle_key)
    assert baseline == mix_sources(docs.repartition(3), rates).collect()
    assert baseline != mix_sources(docs, rates, seed=1).collect()
    assert sum(a.doc_id == b.doc_id for a, b in zip(baseline, baseline[1:])) < 10


def test_source_mix_avoids_python_udfs_and_assigns_unique_copy_numbers(
    spark, sample_dir
):
    mixed_df = source_mix(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert set(collect_row_counts(mixed_df.select("doc_id", "copy")).values()) == {1}
