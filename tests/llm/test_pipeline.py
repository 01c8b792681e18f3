"""End-to-end pipeline tests and edge-case tests for each operator and stage. Texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from reviewlens.llm import queries
from reviewlens.llm.__main__ import main
from reviewlens.llm.licenses import with_licenses
from reviewlens.llm.pii import pseudonymize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, collect_row_counts

BENCHMARK_ITEM = generate_text("item", 40)
PER_ROW_QUERIES = [
    queries.license_scan,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.pseudonymized_documents,
    queries.shard_places,
    queries.archived_pages,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.benchmark_leaks,
]


def write_corpus(spark, corpus_dir, rows):
    extra_columns = [
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
        "map(1, 2) AS extra_map",
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows).selectExpr("*", *extra_columns)
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    pages = docs.selectExpr(
        "doc_id AS page_id", "text AS url", "text AS html", *extra_columns
    )
    pages.write.parquet(f"{corpus_dir}/pages.parquet")
    items = create_df(
        spark,
        "item_id long, text string",
        [(0, BENCHMARK_ITEM), (1, None), (None, generate_text("x", 30))],
    )
    items.selectExpr("*", *extra_columns).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(
    scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd_rows", "no_rows"]
)
def corpus(spark, tmp_path_factory, request):
    return (
        write_corpus(spark, tmp_path_factory.mktemp("corpus"), request.param),
        request.param,
    )


@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_queries_return_one_row_per_input_row(spark, corpus, query):
    corpus_dir, rows = corpus
    id_counts = Counter(row[0] for row in query(spark, corpus_dir).collect())
    assert id_counts == Counter(row[0] for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_input_schema_and_emit_only_input_rows(
    spark, corpus, name, stage
):
    corpus_dir, rows = corpus
    docs = queries.read_corpus_table(spark, corpus_dir)
    result = stage(spark, docs, corpus_dir)
    if name == "sharding":
        result, docs = result.drop("row_number", "shard", "slot"), docs.drop(
            "shard", "slot"
        )
    assert result.dtypes == docs.dtypes
    output_counts, input_counts = (
        collect_row_counts(df.drop("extra_map")) for df in (result, docs)
    )
    assert output_counts.keys() <= input_counts.keys()
    expected_totals = {
        "quality": 5,
        "near_duplicates": len(rows) - 2,
        "mixing": output_counts.total(),
    }
    assert output_counts.total() == (
        expected_totals.get(name, len(rows)) if rows else 0
    )


def test_output_columns_overwrite_only_conflicting_input_columns(spark, corpus):
    docs = queries.read_corpus_table(spark, corpus[0])
    result = pseudonymize(with_licenses(docs), "key")
    overwritten_columns = {"N_WORDS", "labels", "score", "spans"}
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    for row in result.collect():
        assert {
            name for name in CONFLICTING_COLUMN_NAMES if row.asDict().get(name) != name
        } == overwritten_columns


def test_pipeline_filters_mixes_and_shards_documents(spark, tmp_path):
    clean_texts = [generate_text(n, 100 + n) for n in range(150)]
    rejected_texts = [
        clean_texts[0],
        replace_random_words(clean_texts[140], 0, 2),
        f"{generate_text('leak', 90)} {BENCHMARK_ITEM}",
        clean_texts[2].upper(),
        None,
    ]
    rows = [
        (n, text, "en", "web" if n % 10 else "rare")
        for n, text in enumerate(clean_texts + rejected_texts)
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs = queries.read_corpus_table(spark, corpus_dir)
    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, corpus_dir)
        ids_after_stage.append(sorted(collect_by_id(docs)))
    assert ids_after_stage == [list(range(153)), [*range(150), 152], list(range(150))]

    sharded_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in sharded_rows} <= set(range(150))
    assert sum(row.source == "rare" for row in sharded_rows) > 0.17 * len(sharded_rows)
    assert sorted(row.slot * 24 + row.shard for row in sharded_rows) == list(
        range(len(sharded_rows))
    )


def test_cli_writes_parquet_output(spark, corpus, tmp_path):
    main(["license_scan", corpus[0], f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(corpus[1])
