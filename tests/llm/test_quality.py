"""Tests for text statistics against reference counts and robust estimation with injected outliers."""

from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import quality
from reviewlens.llm.queries import quality_verdicts
from reviewlens.llm.robust import chi_square_quantile, fit_mcd
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
    words_of,
)
from tests.support import create_df, read_records


def base_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark, any_scale):
    passage = generate_text("passage", 9)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"{passage} <b>#1</b> {passage}",
        generate_text("long", 300_000),
    ]
    stats = collect_by_id(
        quality.materialize_statistics(create_documents(spark, texts))
    )
    assert [stats[n][3:8] for n in range(len(texts))] == list(
        map(base_statistics, texts)
    )


def test_chi_square_quantiles_match_reference_values():
    cases = {(0.95, 1): 3.841, (0.5, 2): 1.386, (0.975, 8): 17.535, (0.999, 10): 29.588}
    assert {case: round(chi_square_quantile(*case), 3) for case in cases} == cases


def test_mcd_is_robust_to_one_third_outliers(spark, any_scale):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    clean, contaminated = (
        rng.multivariate_normal([5, -2], covariance, n) for n in (6000, 2000)
    )
    contaminated = np.concatenate([contaminated, rng.normal([9, -6], 0.8, (1000, 2))])
    rows = [
        (group, x.tolist())
        for group, points in enumerate((clean, contaminated))
        for x in points
    ]
    points_df = create_df(
        spark, "group long, x array<double>", [*rows, (2, [1.0, 1.0])]
    )
    estimates = collect_by_id(fit_mcd(points_df, [0.05, 0.05]), "group")
    assert [estimates[group].n for group in range(3)] == [6000, 3000, 1]
    for group in (0, 1):
        whitening_matrix = np.reshape(estimates[group].whitener, (2, 2))
        fitted_covariance = np.linalg.inv(whitening_matrix.T @ whitening_matrix)
        assert estimates[group].center == pytest.approx([5, -2], abs=0.12)
        assert fitted_covariance / (
            fitted_covariance[0, 0] if group else 1
        ) == pytest.approx(covariance, abs=0.12)


def test_drops_outliers_and_keeps_documents_typical_of_their_source(spark):
    def generate_table_text(seed):
        return " | ".join(generate_text(seed, 150).split())

    inliers = [("web", generate_text(n, 20 + 7 * n)) for n in range(120)]
    inliers += [("tables", generate_table_text(n)) for n in range(60)] + [
        ("rare", generate_text("rare", 100))
    ]
    repetitive_text = " ".join(
        word for word in generate_text("stutter", 12).split() for _ in range(4)
    )
    outliers = [
        ("web", generate_table_text("junk")),
        ("web", generate_text(1, 99).upper()),
        ("web", repetitive_text),
    ]
    outliers += [
        ("rare", generate_table_text("rare")),
        ("web", "too short"),
        ("web", " ".join(map(str, range(99)))),
    ]
    rows = [
        (n, text, "en", source) for n, (source, text) in enumerate(inliers + outliers)
    ]
    filtered_df = quality.drop_outliers(create_df(spark, DOCUMENT_SCHEMA, rows))
    assert sorted(map(tuple, filtered_df.collect())) == rows[: len(inliers)]


def test_quality_verdicts_match_manual_labels(spark, large_dir):
    verdicts = collect_by_id(quality_verdicts(spark, large_dir))
    for doc in read_records(large_dir, "documents"):
        counts, row = base_statistics(doc["text"]), verdicts[doc["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_records(large_dir, "labels")
    ]
    confusion_matrix = Counter(
        (true_label, row.kept)
        for true_label, row in labeled_rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
