"""Tests for WAND retrieval against brute-force scoring and for benchmark contamination detection."""

import numpy as np
import pytest

from reviewlens.llm import decontamination
from reviewlens.llm.decontamination import (
    split_question_answer,
    drop_contaminated,
    with_leaks,
)
from reviewlens.llm.queries import benchmark_leaks
from reviewlens.llm.wand import InvertedIndex
from reviewlens.session import temporary_settings
from reviewlens.sources.scratch import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, read_records

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 3, 16])
@pytest.mark.parametrize("threshold", [0.25, 1.5, 3])
def test_retrieval_matches_brute_force_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    posting_mask = rng.random((60, 200)) < rng.random((60, 1)) ** 2
    impacts = rng.integers(1, 9, posting_mask.shape) ** 2 / 64 * posting_mask
    query_term_mask = rng.random((80, 60)) < 0.2
    index = InvertedIndex(*np.nonzero(impacts), impacts[impacts > 0], block_size)
    queries, terms = np.nonzero(query_term_mask & impacts.any(axis=1))
    hits = index.search(
        np.tile(queries, 2), np.tile(index.lists_of(terms), 2), threshold
    )
    scores = query_term_mask @ impacts
    assert sorted(hits) == [
        (q, e, scores[q, e]) for q, e in np.argwhere(scores >= threshold)
    ]


def test_detects_injected_items_at_any_offset(spark, any_scale):
    lengths = [6, 15, 27, 28, 65, 300, *range(20, 50)]
    items = [
        (n, generate_text(f"q{n}", length), generate_text(f"a{n}", 5))
        for n, length in enumerate(lengths)
    ]
    contaminated_texts = [
        " ".join(
            [
                generate_text(start, start),
                *items[start % 6][1:],
                generate_text(-start, start % 3 * 70),
            ]
        )
        for start in range(140)
    ]
    texts = [
        *contaminated_texts,
        *(generate_text(n, 900) for n in range(500, 540)),
        *EDGE_CASE_TEXTS,
    ]
    empty_items = [(90, None, None), (91, "?", "")]
    result = collect_by_id(
        with_leaks(
            create_documents(spark, texts),
            create_df(spark, ITEM_SCHEMA, items * 2 + empty_items),
        )
    )
    for n in range(len(texts)):
        assert list(map(tuple, result[n].leaks)) == [(n % 6, 1, 1, 1)] * (
            n < len(contaminated_texts)
        )


def test_partitioned_index_matches_single_index_without_materializing_text(
    spark, monkeypatch
):
    rows = [
        (n or None, generate_text(f"q{n}", 30), generate_text(f"a{n}", 5))
        for n in range(12)
    ]
    all_items_text = " ".join(f"{question} {answer}" for _, question, answer in rows)
    docs = create_documents(
        spark,
        [all_items_text, all_items_text, rows[3][1], generate_text(0, 200), None, ""],
    )
    items = create_df(spark, ITEM_SCHEMA, rows)
    materialized_types = set()
    expected = collect_by_id(with_leaks(docs, items))

    def materialize_spy(df):
        materialized_types.update(dtype for _, dtype in df.dtypes)
        return materialize_as_table(df)

    monkeypatch.setattr(decontamination, "materialize_as_table", materialize_spy)
    with temporary_settings(spark, {decontamination.INDEX_WORDS_CONF: "150"}):
        assert collect_by_id(with_leaks(docs, items)) == expected
    assert len(expected[0].leaks) == len(rows) and "string" not in materialized_types


def test_contamination_requires_sequence_overlap_not_just_shared_words(spark):
    question = generate_text("question", 48)
    answer = generate_text("answer", 12)
    unrelated_items = [(n, generate_text(n, 40), "ba") for n in range(1, 30)]
    cases = {
        f"{question.upper().replace(' ', ' * ')} Answer: {answer}": (1, 1),
        f"{generate_text(1000, 200)} {question}": (1, 0),
        f"{replace_random_words(question, 0, 2)} {answer}": (
            pytest.approx(0.9, abs=0.08),
            1,
        ),
        " ".join(sorted(f"{question} {answer}".split())): None,
        " ".join(question.split()[:10]): None,
        answer: None,
    }
    docs = create_documents(spark, cases)
    items = create_df(spark, ITEM_SCHEMA, [(None, question, answer), *unrelated_items])
    result = collect_by_id(with_leaks(docs, items))
    overlaps = [
        next((leak[2:] for leak in result[n].leaks), None) for n in range(len(cases))
    ]
    assert overlaps == list(cases.values())
    assert sorted(collect_by_id(drop_contaminated(docs, items))) == [3, 4, 5]
    assert drop_contaminated(docs, items.limit(0)).count() == 6


def test_long_excerpt_of_item_counts_as_contamination(spark):
    words = generate_text("long item", 400).split()
    unrelated_items = [(n, generate_text(n, 40), "ba") for n in range(1, 30)]
    items = create_df(
        spark, ITEM_SCHEMA, [(0, " ".join(words), None), *unrelated_items]
    )
    texts = [
        " ".join(
            [generate_text(f"x{n}", n), *words[n : n + 32], generate_text(f"y{n}", 50)]
        )
        for n in range(80)
    ]
    assert drop_contaminated(create_documents(spark, texts), items).isEmpty()


def test_retrieves_items_that_share_a_template(spark):
    template = generate_text("template", 40)
    items = create_df(
        spark, "item_id long, text string", [(n, f"{template} {n}") for n in range(40)]
    )
    items = items.union(
        create_df(spark, "item_id long, text string", [(40, template), (41, None)])
    )
    [row] = with_leaks(
        create_documents(spark, [f"{template} 7"]), split_question_answer(items)
    ).collect()
    assert {7, 40} <= {leak.item_id for leak in row.leaks}


def test_benchmark_leaks_flags_all_exact_copies_with_few_false_positives(
    spark, large_dir
):
    items = [item["text"] for item in read_records(large_dir, "benchmark")]
    docs = read_records(large_dir, "documents")
    expected_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in (doc["text"] or "") for item in items)
    }
    flagged_ids = set(
        collect_by_id(benchmark_leaks(spark, large_dir).where("contaminated"))
    )
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 0.03 * len(expected_ids)
    )
