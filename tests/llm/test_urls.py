"""Tests for URL rule matching and model predictions on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm.frames import BROADCAST_BYTES_CONF
from reviewlens.llm.markov import LikelihoodRatio, MarkovModel
from reviewlens.llm.queries import URL_RULES, url_verdicts
from reviewlens.llm.urls import (
    UrlModel,
    UrlRule,
    with_model_verdicts,
    with_rule_verdicts,
)
from reviewlens.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, lower
from tests.support import create_df, read_records, collect_row_counts

EXAMPLE_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed, n):
    rng = random.Random(seed)
    words = {
        "allow": "library science history news garden museum recipes physics online best".split(),
        "block": "casino bets pills jackpot bonus xxx cheap winner online best".split(),
    }
    for verdict in rng.choices(list(words), [3, 1], k=n):
        a, b, c = rng.choices(words[verdict], k=3)
        yield f"https://{a}-{b}.example/{c}/{rng.randrange(10**4)}", verdict


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://Example.ORG/es/x?y": (
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/en/12#f": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "x://com/de/\nline": ("com", "/de/\nline", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, None),
        "/go?to=http://a.com/fr/b://c": ("a.com", "/fr/b://c", "com/fr/", "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = with_rule_verdicts(
        create_df(spark, "url string", list(cases)), URL_RULES
    )
    assert {
        url: row[1:] for url, row in collect_by_id(result_df, "url").items()
    } == cases


def test_tied_rules_block_and_empty_rules_return_null(spark):
    pages_df = create_df(spark, "url string", ["http://a.org/"])
    tied_rules = [UrlRule("block", "org"), UrlRule("allow", "org")]
    verdicts = [
        with_rule_verdicts(pages_df, rules).first().verdict
        for rules in (tied_rules, [])
    ]
    assert verdicts == ["block", None]


def test_pruned_model_probabilities_sum_to_one():
    counts = {ord("a"): 5, ord("b"): 2, 1 << 56 | int.from_bytes(b"ab"): 2}
    model = MarkovModel(
        pa.table({"key": list(counts), "count": list(counts.values())}), 2
    )
    for context in (b"xa", b"zz"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp(model.log_probabilities(ngrams)).sum() == pytest.approx(1)
    expected = (2 + (2 + 2 / 256) / 9) / 3
    ngram = np.array([int.from_bytes(b"xab")])
    assert np.exp(model.log_probabilities(ngram)) == pytest.approx(expected)


def iter_ngram_contexts(text, order):
    padded = b"\xff" * order + lower(text).encode() + b"\xff"
    for i in range(order, len(padded)):
        yield [padded[i - n : i] for n in range(order + 1)], padded[i]


def mean_log_probabilities(train_texts, texts, order):
    transition_counts = defaultdict(Counter)
    for contexts, byte in (
        step for text in train_texts for step in iter_ngram_contexts(text, order)
    ):
        for context in contexts:
            transition_counts[context][byte] += 1

    def log_probability(contexts, byte):
        probability = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            probability = (counts[byte] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    return np.array(
        [
            np.mean([log_probability(*s) for s in iter_ngram_contexts(t, order)])
            for t in texts
        ]
    )


def test_log_ratios_match_unpruned_reference_models(spark, any_scale):
    train_sets = [
        [u for u, v in generate_labelled_urls(0, 300) if v == label]
        for label in ("allow", "block")
    ]
    texts = [
        *(url for url, _ in generate_labelled_urls(1, 50)),
        *EDGE_CASE_TEXTS[1:],
        *train_sets[1][:3] * 2,
    ]
    model = LikelihoodRatio(
        *(create_df(spark, "text string", urls) for urls in train_sets), order=5
    )
    rows = sorted(
        model.with_log_ratios(create_df(spark, "text string", texts)).collect()
    )
    allow_log_probs, block_log_probs = (
        mean_log_probabilities(urls, sorted(texts), 5) for urls in train_sets
    )
    assert [row.text for row in rows] == sorted(texts)
    assert [row.log_ratio for row in rows] == pytest.approx(
        block_log_probs - allow_log_probs, abs=1e-7
    )


def test_verdicts_match_with_and_without_broadcast(spark):
    train_df = create_df(spark, EXAMPLE_SCHEMA, list(generate_labelled_urls(0, 400)))
    pages_df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [*(url for url, _ in generate_labelled_urls(1, 40)), *EDGE_CASE_TEXTS * 2],
    )
    pages_df = pages_df.selectExpr("*", "1 AS text", "2 AS doc_id", "3 AS `odd.name`")
    expected = collect_row_counts(with_model_verdicts(pages_df, UrlModel(train_df)))
    with temporary_settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        model = UrlModel(train_df)
    assert collect_row_counts(with_model_verdicts(pages_df, model)) == expected
    assert with_model_verdicts(pages_df.limit(0), model).isEmpty()


def test_model_is_accurate_and_calibrated_on_held_out_urls(spark):
    model = UrlModel(
        create_df(spark, EXAMPLE_SCHEMA, list(generate_labelled_urls(0, 3000)))
    )
    held_out_df = create_df(
        spark,
        "url string, truth string, verdict string",
        list(generate_labelled_urls(1, 1500)),
    )
    rows = with_model_verdicts(held_out_df, model).collect()
    assert np.mean([row.verdict == row.truth for row in rows]) > 0.97
    block_rate = np.mean([row.truth == "block" for row in rows])
    assert np.mean([row.block_probability for row in rows]) == pytest.approx(
        block_rate, abs=0.02
    )
    edge_cases_df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [None, "", "http://" + "casino-bets" * 50_000, ("casino", "allow")],
    )
    rows = with_model_verdicts(edge_cases_df, model).collect()
    assert rows[0][1:] == rows[1][1:] and [row.verdict for row in rows[2:]] == [
        "block",
        "allow",
    ]


def test_single_class_model_blocks_no_additional_urls(spark):
    train_df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [(f"http://a/{n}", "block") for n in range(30)] + ["http://a/"],
    )
    result_df = with_model_verdicts(train_df, UrlModel(train_df))
    verdict_counts = collect_row_counts(
        result_df.select("verdict", "block_probability")
    )
    assert verdict_counts == {("block", None): 30, ("allow", None): 1}


def test_url_verdicts_classifies_all_pages_and_respects_rules(spark, sample_dir):
    rows = url_verdicts(spark, sample_dir).collect()
    verdicts_by_rule = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES}
    assert len(rows) == len(read_records(sample_dir, "pages"))
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, {"allow", "block"})
        for row in rows
    )
