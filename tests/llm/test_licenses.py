"""Tests for license keyword prefilters, match suppression and phrase counts. Notices are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm.licenses import (
    CONFIDENCE,
    Rule,
    default_rules,
    parse_rules,
    with_licenses,
)
from reviewlens.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    lower,
    generate_text,
)
from tests.support import get_physical_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "# SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License,\n * Version 2.0 (the License)": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Dual: MIT license or Apache-2.0 license. All rights reserved": [
        "all-rights-reserved",
        "apache-2.0",
        "mit",
    ],
    "This is not licensed under the MIT License.": [],
    "BSD 3-Clause, compatible with the GNU General Public License": ["bsd-3-clause"],
    "© 2021. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Er kam mit dem Zug. Submit license forms; permit licenses.": [],
    "mit license mit license MIT_LICENSE mit licenseé": ["mit"],
    f"{generate_text('before', 250_000)} GPLv3": ["gpl-3.0"],
}


def normalise_tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_default_rules_are_unique_and_have_required_keywords():
    rules = default_rules()
    assert len({rule.signature for rule in rules}) == len(rules) > 300
    assert all(rule.keywords and rule.evidence in CONFIDENCE for rule in rules)
    custom_rule = Rule("x", "name", "(?:the |a )?foo ?bar baz(?: 2)? {L} quux")
    assert custom_rule.keywords == [b"quux", b"baz"]
    with pytest.raises(ValueError, match="always there"):
        assert Rule("x", "name", "one|other").keywords


@given(st.sampled_from(default_rules()), st.data())
@settings(max_examples=800, deadline=None, database=None, derandomize=True)
def test_every_rule_match_contains_its_keywords(rule, data):
    match = data.draw(
        st.from_regex(re.compile(rule.expression, re.ASCII), fullmatch=True)
    )
    assert set(rule.keywords) <= set(match.encode().split(b" "))


def test_labels_each_notice_with_most_specific_license(spark, any_scale):
    result = collect_by_id(with_licenses(create_documents(spark, NOTICES)))
    assert [result[n].labels for n in range(len(NOTICES))] == list(NOTICES.values())
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
        for row in result.values()
    )


def test_keyword_prefilter_preserves_all_matches(spark):
    texts = [text[-300:] for text in NOTICES]
    result = collect_by_id(with_licenses(create_documents(spark, texts)))
    for n, text in enumerate(texts):
        normalised_text = f" {' '.join(normalise_tokens(text))} "
        expected = [
            (rule.signature, normalised_text.count(" ", 0, match.start()))
            for rule in default_rules()
            for match in re.finditer(f" (?:{rule.expression})(?= )", normalised_text)
        ]
        actual = [
            (detection.rule, detection.start) for detection in result[n].detections
        ]
        assert sorted(actual) == sorted(expected)


def test_priority_overrides_match_length_and_ties_may_overlap(spark):
    rules = parse_rules(
        "[tag]\nhigh c\n[name]\nlong a b c\nleft d e\nright e f\ninner e\nlate d e"
    )
    [row] = with_licenses(create_documents(spark, ["a b c d e f"]), rules).collect()
    assert row.labels == ["high", "left", "right"]


def test_license_scan_counts_literal_phrases_without_shuffle(spark, tmp_path):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    texts = [*NOTICES, *EDGE_CASE_TEXTS]
    create_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = license_scan(spark, str(tmp_path))
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    for n, row in collect_by_id(result).items():
        words = normalise_tokens(texts[n])
        labels_by_offset = {
            offset: label
            for label, phrase in phrases.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        first_offset = min(labels_by_offset, default=None)
        last_offset = max(labels_by_offset, default=None)
        labels = sorted(set(labels_by_offset.values()))
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            first_offset,
            last_offset,
            ",".join(labels),
        )
        assert row.labels == ",".join(sorted({*labels, *NOTICES.get(texts[n], [])}))
