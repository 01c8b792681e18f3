"""Tests for PII pseudonymization. All names, numbers, addresses and credentials are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import entities
from reviewlens.llm.entities import GIVEN_NAMES
from reviewlens.llm.pii import assign_surrogates, pseudonymize
from reviewlens.llm.queries import pseudonymized_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)
from tests.support import create_df, get_physical_plan, read_records

# Each case is (preceding text, PII value, entity kind, regex the surrogate must match).
PII_CASES = [
    (
        "",
        "jo.doe+1@mail7.example.com",
        "email",
        r"[a-z]{2}\.[a-z]{3}\+\d@[a-z]{4}\d\.[a-z]{7}\.com",
    ),
    ("<", "иван@почта.рф", "email", r"[а-я]{4}@[а-я]{5}\.рф"),
    ("+1 ", "(212) 555-0147", "phone", r"\([2-9]\d\d\) \d{3}-\d{4}"),
    ("+49 ", "30 5550 1234", "phone", r"\d\d \d{4} \d{4}"),
    ("", "4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("", "0219538112535716", "card", r"0\d{15}"),
    ("", "DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("", "078-05-1120", "national_id", r"\d{3}-\d\d-\d{4}"),
    ("", "203.0.113.42", "ipv4", r"[12]\d\d\.\d\.[12]\d\d\.\d\d"),
    ("", "2001:db8::8a2e:370", "ipv6", r"\d{4}:[a-f]{2}\d::[0-9a-f]{4}:\d{3}"),
    ("", "00:1B:44:11:3A:B7", "mac", r"[0-9A-F]{2}(:[0-9A-F]{2}){5}"),
    ('token = "', "0123456789abcdef0123", "secret", r"\d{10}[a-f]{6}\d{4}"),
    ("db_password=", "Hunter-2x", "secret", r"[A-Z][a-z]{5}-\d[a-z]"),
    ("AKIA", "MADEUPFORTEST234", "secret", r"[A-Z]{13}\d{3}"),
    (
        "Bearer eyJ",
        "madeupone.madeuptwo.madeupsix",
        "secret",
        r"[a-z]{9}(\.[a-z]{9}){2}",
    ),
    ("PRIVATE KEY-----\n", "madeup" * 8 + "\nKEY", "secret", r"[a-z]{48}\n[A-Z]{3}"),
    ("at ", "221 Old Quill Street", "street", r"[1-9]\d\d( [A-Z][a-z]+){2} Street"),
    ("au ", "12, rue de la Plume", "street", r"[1-9]\d, rue de la [A-Z][a-z]+"),
    ("en ", "Calle del Ensayo 7", "street", r"Calle del [A-Z][a-z]+ [1-9]"),
    ("in ", "Federstraße 19", "street", r"[A-Z][a-z]+straße [1-9]\d"),
    ("Federweg ", "198.51.100.7", "ipv4", r"[12]\d\d\.\d\d\.[12]\d\d\.\d"),
    ("DOB: ", "31/31/1980", "birth_date", r"\d\d/\d\d/\d{4}"),
    ("Dr. ", "Okonkwo", "name", r"[A-Z][a-z]{4,}"),
]


def extract_replacements(row):
    return [row.text[span.start : span.start + span.length] for span in row.spans]


def test_replacement_preserves_format_and_surrounding_text(spark, any_scale):
    def build_text(values):
        return " ".join(
            f"🙂 {prefix}{value}." for (prefix, *_), value in zip(PII_CASES, values)
        )

    values = [value for _, value, _, _ in PII_CASES]
    adjacent_text = " ".join(prefix + value for prefix, value, _, _ in PII_CASES)
    result = collect_by_id(
        pseudonymize(
            create_documents(spark, [build_text(values), adjacent_text]), "key"
        )
    )
    surrogates = extract_replacements(result[0])
    assert result[0].text == build_text(
        surrogates
    ) and surrogates == extract_replacements(result[1])
    assert [span.kind for span in result[0].spans] == [
        kind for _, _, kind, _ in PII_CASES
    ]
    for (_, value, _, pattern), surrogate in zip(PII_CASES, surrogates):
        assert surrogate != value and re.fullmatch(pattern, surrogate)
    card, iban = (surrogates[n].replace(" ", "") for n in (4, 6))
    assert (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Quill met Anna Quill and Mr. Peter Quill. Anna left; Quills stayed.",
        "Ольга Тестова и Иван Тестов",
        "Ελένη Δοκιμάκη, Νίκος Δοκιμάκης",
        "Ask Prof. Dr. Anna Quill.",
    ]
    result = collect_by_id(pseudonymize(create_documents(spark, texts), "key"))
    surname, female_name, _, male_name, *_ = extract_replacements(result[0])
    assert result[0].text == (
        f"{surname} met {female_name} {surname} and Mr. {male_name} {surname}. {female_name} left; Quills stayed."
    )
    assert result[3].text == f"Ask Prof. Dr. {female_name} {surname}."
    assert not {surname, female_name, male_name} & {"Quill", "Anna", "Peter"}
    russian_names = extract_replacements(result[1])
    greek_names = extract_replacements(result[2])
    for script, given_names in {
        "Latin": (female_name, male_name),
        "Cyrillic": russian_names[::2],
        "Greek": greek_names[::2],
    }.items():
        assert all(
            name in GIVEN_NAMES[script, gender].split()
            for name, gender in zip(given_names, ("female", "male"))
        )
    assert re.fullmatch("[А-Я][а-я]+а [А-Я][а-я]+[вн]", " ".join(russian_names[1::2]))
    assert re.fullmatch("[Α-Ω][α-ω]+[ηυα] [Α-Ω][α-ω]+ς", " ".join(greek_names[1::2]))


def test_replaces_every_word_of_multi_word_names(spark):
    cases = {
        "{} F. {} wrote": ["John", "Quill"],
        "ask Mrs. {} {}.": ["Zelda", "Inkwell"],
        "{} {} {}, and {} again": ["John", "Blotter", "Nibb", "Nibb"],
        "{} von der {} and Dr. J. {}": ["Ursula", "Feder", "Vellum"],
        "{} {} Wins The Prize": ["Anna", "Quill"],
    }
    texts = [template.format(*words) for template, words in cases.items()]
    result = collect_by_id(pseudonymize(create_documents(spark, texts), "key"))
    for n, (template, words) in enumerate(cases.items()):
        surrogates = extract_replacements(result[n])
        assert result[n].text == template.format(*surrogates) and not set(
            surrogates
        ) & set(words)


def test_shifted_birth_dates_are_valid_unique_and_consistent_across_formats(spark):
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    birth_dates = [date(1969, 6, 1) + timedelta(n) for n in range(400)]
    texts = [
        ", ".join(f"born on {birth_date:{fmt}}" for fmt in date_formats)
        for birth_date in birth_dates
    ]
    result = collect_by_id(pseudonymize(create_documents(spark, texts), "key"))
    shifted_dates = set()
    for n, birth_date in enumerate(birth_dates):
        [shifted] = set(
            map(datetime.strptime, extract_replacements(result[n]), date_formats)
        )
        assert 0 < abs((shifted.date() - birth_date).days) < 3 * 365
        shifted_dates.add(shifted)
    assert len(shifted_dates) == len(birth_dates)


def test_surrogates_are_deterministic_per_entity_and_key(spark):
    docs = create_documents(
        spark, ["+1 (212) 555-0147 jo@example.org", "212.555.0147 JO@EXAMPLE.ORG"]
    )
    runs = (docs, "a"), (docs.repartition(3), "a"), (docs, "b")
    baseline, repartitioned, rekeyed = (
        collect_by_id(pseudonymize(df, key)) for df, key in runs
    )
    (phone, email), (dotted_phone, uppercase_email) = extract_replacements(
        baseline[0]
    ), extract_replacements(baseline[1])
    assert (
        re.findall(r"\d", phone) == re.findall(r"\d", dotted_phone)
        and email.upper() == uppercase_email
    )
    assert baseline == repartitioned and not set(
        extract_replacements(baseline[0])
    ) & set(extract_replacements(rekeyed[0]))


@pytest.mark.parametrize("n_values", [20, 100])
def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(
    spark, n_values
):
    originals = [f"{n:02d}" for n in range(n_values)]
    entities_df = create_df(
        spark,
        "kind string, entity string",
        [("secret", value) for value in originals * 2],
    )
    rows = assign_surrogates(entities_df, "key").collect()
    assert sorted(row.entity for row in rows) == originals
    assert len({row.surrogate for row in rows} - set(originals)) == n_values


def test_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        "Version 2.0, 1.2.3.4.5, 999.1.1.1, on 2024-01-15 at 12:30:45, pi is 3.141592653589793.",
        "A street of 12 houses, 3 Main Streets, der Feldweg, Calle Mayor, born in 1980.",
        "The General Public License. A token: something,1. Anna went to @home. Use std::vector.",
    ]
    result = collect_by_id(pseudonymize(create_documents(spark, texts), "key"))
    assert all(
        (result[n].text, result[n].spans) == (text, []) for n, text in enumerate(texts)
    )


def test_word_skipping_optimization_preserves_all_mentions(spark, monkeypatch):
    cues = [*entities.BIRTH_CUES.split("|"), "born On", "date of Birth:"]
    fragments = [
        *(prefix + value for prefix, value, _, _ in PII_CASES),
        *(f"{cue} 1980-02-03" for cue in cues),
        *(f"{street} Plume 3" for street in entities.STREETS_BEFORE_NAME.split()),
        *"pwd = madeup|secret=madeup|é@example.org|ab:cd:ef:ab:cd:ef|Anna Quill|año|ba".split(
            "|"
        ),
    ]
    rng = random.Random(0)
    separators = [" ", " ", ". ", ", ", "\n", ".", "", " = ", "-"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in "abc")
        for _ in range(2000)
    ]

    def collect_mentions():
        text_col = F.col("text")
        mentions_col = F.regexp_extract_all(
            text_col, entities.mention_pattern(text_col), 0
        )
        mentions_df = create_documents(spark, texts).select(
            entities.has_entity(text_col), mentions_col
        )
        return list(map(tuple, mentions_df.collect()))

    optimized_result = collect_mentions()
    monkeypatch.setattr(entities, "_START", entities._WORD_START)
    assert (
        optimized_result == collect_mentions()
        and sum(has_match for has_match, _ in optimized_result) > 1500
    )


def test_pseudonymized_documents_avoids_python_udfs_and_changes_only_texts_with_pii(
    spark, large_dir
):
    result = pseudonymized_documents(spark, large_dir)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    texts = {doc_id: row.text for doc_id, row in collect_by_id(result).items()}
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) 555-\d{4}|\d+(?:\.\d+){3}|AKIA\w{16}|\b(?=\w*\d)[0-9a-fA-F]{16,}"
    )
    for doc in read_records(large_dir, "documents"):
        pii_values, output_text = (
            pii_pattern.findall(doc["text"] or ""),
            texts[doc["doc_id"]],
        )
        assert (
            not any(value in output_text for value in pii_values)
            if pii_values
            else output_text == doc["text"]
        )
