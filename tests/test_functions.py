import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import (
    authors,
    documents,
    keywords,
    labels,
    numbers,
    text,
    times,
    urls,
)
from reviewlens.operators.tagging import with_labels
from reviewlens.vocabulary import LABELS
from tests.support import evaluate_column_function, create_df


def assert_cases(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def collect_labels(spark, bodies, lexicon=LABELS):
    tagged_df = with_labels(create_df(spark, "body string", bodies), lexicon)
    return [row.labels for row in tagged_df.collect()]


def test_labels_match_at_unicode_word_start(spark):
    cases = {
        "Inline it and change the name": ["Chang*", "Chang* the name", "Inlin*"],
        "Wrong address": ["Add*"],
        "clean code review": ["Code review", "Clean code"],
        "CLEANING\xa0\n upstream": ["Clean* up"],
        "remove unused\x1cdependency": ["Remov*", "Remov* unused dependencies"],
        "(cleanup)": ["Cleanup"],
        "😀fix ſplit": ["Fix*", "Split*"],
        "cleanups cleanupé": [],
        "prefix auto_fix éadd 𝐀add v2move": [],
        "code, review": [],
        "": [],
        None: [],
    }
    assert dict(zip(cases, collect_labels(spark, list(cases)))) == cases
    assert_cases(
        spark,
        keywords.matches_any,
        {body: bool(matches) for body, matches in cases.items()},
    )


def test_labels_match_per_label_regex_on_random_text(spark):
    rng = random.Random(1)
    tokens = [word.strip("*") for label in LABELS for word in label.split()]
    tokens += [*(label.replace("*", "ed") for label in LABELS), *"éİıſ𝐀_7²\u0301"]
    separators = [" ", " ", " ", "", "\n\t", "\u3000", "\x1f", "-", "\x00", "\u200b"]
    bodies = [
        "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(5000)
    ]

    def compile_pattern(label):
        stem = label.replace("dependencies", "dependenc*").replace(
            "Cleanup", r"Cleanup\b"
        )
        return re.compile(
            r"\b" + stem.replace("*", r"\w*").replace(" ", r"\s+"), re.IGNORECASE
        )

    patterns = {label: compile_pattern(label) for label in LABELS}
    expected = [
        [label for label in LABELS if patterns[label].search(body)] for body in bodies
    ]
    assert collect_labels(spark, bodies) == expected
    assert evaluate_column_function(spark, keywords.matches_any, bodies) == list(
        map(bool, expected)
    )


def test_labels_match_at_end_of_long_text(spark):
    bodies = [
        "word " * 400_000 + "rename",
        "x" * 1_000_000 + " fix",
        "add," * 50_000 + "split",
    ]
    assert collect_labels(spark, bodies) == [["Renam*"], ["Fix*"], ["Add*", "Split*"]]


def test_lexicon_is_configurable(spark):
    lexicon = ["re-use*", "don't repeat", "c++", "a", "Épur* le code"]
    bodies = ["RE-USED, don't  repeat", "reuse c+", "C++ and", "ÉPUREZ le code"]
    expected = [["re-use*", "don't repeat"], [], ["c++", "a"], ["Épur* le code"]]
    assert collect_labels(spark, bodies, lexicon) == expected
    assert collect_labels(spark, ["fix"], []) == [[]]
    with pytest.raises(ValueError, match="must start with"):
        keywords.matches_any("body", ["*"])


def test_first_matching_rule_determines_category(spark):
    cases = {
        "simplify and move": "Changements structurels",
        "migrate, then replace": "Changements structurels",
        "poor code organization": "Nommage / lisibilité",
        "clean up the duplicate": "Code mort / nettoyage",
        "reorganize": "Organisation du code",
        "fix the duplicate": "Duplication",
        "port it": "Remplacement / migration",
        "cleanups": "Autre",
        None: "Autre",
    }
    assert_cases(spark, keywords.first_match_category, cases)


def test_whitespace_handling_and_tokenization_are_unicode_aware(spark):
    strip_cases = {
        "\xa0\x1c a b\u3000\n": "a b",
        "\u200ba\x00": "\u200ba\x00",
        None: "",
    }
    assert_cases(spark, text.strip, strip_cases)
    assert_cases(spark, text.one_line, {" a\r\n\xa0b ": "a b", None: ""})
    assert_cases(
        spark,
        text.words,
        {"Größe: auto_fix, 2x!": ["größe", "auto_fix", "2x"], None: []},
    )


def test_illegal_characters_are_removed_before_truncation(spark):
    cases = {
        "\x00" * 10 + "😀" * 32_768: "😀" * 32_767,
        "\x0b\t\n\r\x1f\x7f": "\t\n\r\x7f",
        None: None,
    }
    assert_cases(spark, text.spreadsheet_text, cases)


def test_extracts_repository_and_pr_number_from_url(spark, monkeypatch):
    monkeypatch.delenv(urls.HOST_ENV_VAR)
    cases = {
        "https://github.com/o/r/pull/7/": ("o/r", "7"),
        " https://github.com/o/r/pull/7/files\n": ("o/r", "7"),
        "https://github.com/o/r/pull/7#discussion_r1": ("o/r", "7#discussion_r1"),
        "https://github.com/o/pull/pull/7": ("o/pull", "7"),
        "https://github.com/o/pull/pull/7/files": ("o/pull", "pull"),
        "https://api.github.com/repos/o/r/pulls/7": ("repos/o", ""),
        "https://githubxcom/o/r/xpull/7": ("", ""),
        "github.com/o/r/pull/7": ("", "7"),
        "https://github.com/o/r/pull//": ("o/r", ""),
        None: ("", ""),
    }
    assert_cases(
        spark,
        lambda c: F.struct(urls.repository_name(c), urls.pull_request_number(c)),
        cases,
    )


def test_parses_and_classifies_delimited_labels(spark):
    def classify_labels(column):
        label_array = labels.split_labels(column)
        return F.struct(
            labels.primary_label(label_array),
            labels.join_classes(labels.label_categories(label_array), "none"),
            labels.join_classes(labels.label_types(label_array), "none"),
        )

    cases = {
        "; Split* ;Extract*;fix*": (
            "Split*",
            "Changement structurel | Autre",
            "Decoupage / split | Extraction | Autre / a verifier",
        ),
        ";": ("", "none", "none"),
        None: ("", "none", "none"),
    }
    assert_cases(spark, classify_labels, cases)


def test_author_classification(spark):
    type_cases = {" USER\xa0": "human", "Bot\t": "bot", "users": "other", None: "other"}
    assert_cases(spark, authors.declared_type, type_cases)
    login_cases = {
        "ci[bot]": True,
        "my-github-actions": True,
        "bot": False,
        "[BOT]": False,
        None: False,
    }
    assert_cases(spark, authors.has_bot_login, login_cases)


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    invalid_inputs = [
        "2025-02-30T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00.5Z",
        "2025-01-01T00:00:00Z\n",
        "2025-01-01T00:00:00+0100",
        "0000-01-01T00:00:00Z",
        None,
    ]
    valid_cases = {"1970-01-01T00:00:07Z": 7, "1970-01-01T05:30:00+05:30": 0}
    assert_cases(
        spark,
        lambda c: F.unix_seconds(times.parse_timestamp(c)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_days_and_months_are_in_utc(spark):
    day_cases = {
        "2025-01-31T23:59:59Z": datetime.date(2025, 1, 31),
        "2025-01-31T23:00:00-01:00": datetime.date(2025, 2, 1),
        "1969-12-31T23:59:59Z": datetime.date(1969, 12, 31),
    }
    assert_cases(spark, lambda c: times.utc_day(times.parse_timestamp(c)), day_cases)
    month_cases = {
        timestamp: day.replace(day=1) for timestamp, day in day_cases.items()
    }
    assert_cases(
        spark, lambda c: times.utc_month(times.parse_timestamp(c)), month_cases
    )


def test_ratio_rounding_and_edge_cases(spark):
    one, zero = F.lit(1), F.lit(0)
    result_df = spark.range(1).select(
        numbers.round_half_even(F.lit(23) / 40, 2),
        numbers.rounded_percent(one, F.lit(16)),
        numbers.percent(one, zero),
        numbers.ratio_or_zero(one, zero),
        numbers.wilson_interval(zero, F.lit(7))[0],
        numbers.wilson_interval(F.lit(7), F.lit(7))[1],
    )
    assert result_df.first() == (0.57, 6.2, None, 0.0, 0.0, 1.0)


def test_parse_json_strict_requires_single_complete_document(spark):
    def parse_counts(column):
        document = documents.parse_json_strict(column, documents.DOCUMENT_SCHEMA)
        return F.struct(
            documents.commit_count(document), documents.refactoring_count(document)
        )

    valid_cases = {
        " {}\n": (0, 0),
        '{"type": 5, "commits": [{"sha1": null}, {"sha1": "a", "x": {"sha1": 1}}, null]}': (
            3,
            0,
        ),
        '{"commits": null, "rejected": "x"}': (0, 0),
        '{"commits": [{"refactorings": [{}, {}]}, {"refactorings": null}, {}]}': (3, 2),
    }
    # Synthetic documents, deliberately corrupted.
    corrupt_inputs = [
        "",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'commits': []}",
        None,
        '{"commits": [',
        '{"commits": [{}',
        '{"commits": 5}',
        '{"commits": [{"refactorings": 1}]}',
        '{}], "closed": true} garbage',
        '{}], "x": [1',
        '{}, {}], "x": [1',
        '{"commits": [{"sha1": 5}]}',
        '{"commits": [{"refactorings": [{"type" : {"a": 1}}]}]}',
        r'{"commits": [{"sh\u00611": true}]}',
        '{}, {"commits": [{}]}]}',
    ]
    assert_cases(
        spark, parse_counts, valid_cases | dict.fromkeys(corrupt_inputs, (None, None))
    )
