"""Keyed, format-preserving PII surrogates built from native Spark expressions."""

import hmac
import json
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.llm.entities import (
    BIRTH_DATE,
    GIVEN_NAMES,
    NAME,
    PARTICLES,
    STREET,
    STREET_SUFFIXES,
    STREETS_AFTER_NAME,
    STREETS_BEFORE_NAME,
    any_of,
)

# Maps each regex character class to its replacement alphabet.
ALPHABETS = {
    "[0-9]": string.digits,
    r"[\p{IsLatin}&&\p{Ll}]": string.ascii_lowercase,
    r"\p{IsLatin}": string.ascii_uppercase,
    r"[\p{IsCyrillic}&&\p{Ll}]": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsCyrillic}": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"[\p{IsGreek}&&\p{Ll}]": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsGreek}": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطعفقكلمنهوي",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하민서준지현",
    r"\p{IsHan}": "山川田中林木水火金土天明文华安平东西南北",
}
# Surname components per script: consonants, vowels, masculine suffixes and feminine suffixes.
SURNAME_PARTS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou", "n r l s ck tt rd", "n r l s ck tt rd"),
    "Cyrillic": ("бвгдзклмнпрстфхш", "аеиоу", "нов лев кин ров", "нова лева кина рова"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειο", "κης δης τος λας", "κη δη του λα"),
}
_FEMININE_ENDING = r"[аяηήαάυύ]\z"
_GROUPED_KINDS = ("phone", "card", "national_id", "iban")
_FORMAT_PRESERVING_ATTEMPTS = 8
_DAYS_PER_CYCLE = 1024


def canonicalize(kind: Column, value: Column) -> Column:
    """Normalize an entity: strip number separators, lowercase email/IPv6/MAC, use ISO dates."""
    month_first = F.regexp_replace(value, r"(..)\.(..)\.", "$2/$1/")
    return (
        F.when(kind.isin(*_GROUPED_KINDS), _strip_separators(value))
        .when(kind.isin("email", "ipv6", "mac"), F.lower(value))
        .when(
            kind == BIRTH_DATE,
            F.regexp_replace(month_first, "(..)/(..)/(....)", "$3-$1-$2"),
        )
        .otherwise(value)
    )


def apply_original_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the original value's separators, date format or case to a canonical surrogate."""

    def substitute_char(character: Column, index: Column) -> Column:
        offset = F.length(_strip_separators(F.left(value, index)))
        replacement = F.substring(surrogate, offset + 1, 1)
        return F.when(_strip_separators(character) == "", character).otherwise(
            replacement
        )

    extra_chars = F.substr(surrogate, F.length(_strip_separators(value)) + 1)
    formatted = F.concat(
        F.array_join(F.transform(F.split(value, ""), substitute_char), ""), extra_chars
    )
    is_uppercase = (value == F.upper(value)) & (value != canonicalize(kind, value))
    date_template = F.when(value.contains("."), "$3.$2.$1").when(
        value.contains("/"), "$2/$3/$1"
    )
    date = F.regexp_replace(surrogate, "(.+)-(.+)-(.+)", date_template.otherwise("$0"))
    return (
        F.when(kind.isin(*_GROUPED_KINDS), formatted)
        .when(kind == BIRTH_DATE, date)
        .when(is_uppercase, F.upper(surrogate))
        .otherwise(surrogate)
    )


def given_name_surrogate(key: str, name: Column) -> Column:
    """Return the next name of the same script and gender in a keyed cycle, or null if unknown."""
    replacements = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        replacements |= zip(cycle, cycle[1:] + cycle[:1])
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(replacements)), "map<string, string>"), name
    )


def birth_date_surrogate(key: str, date: Column) -> Column:
    """Rotate a date by a keyed nonzero offset within its 1024-day cycle; null if invalid."""
    day = F.unix_date(date.try_cast("date"))
    cycle_start = day - F.pmod(day, F.lit(_DAYS_PER_CYCLE))
    offset = (
        _random_int(
            keyed_seed(key, F.lit(BIRTH_DATE), cycle_start), 0, _DAYS_PER_CYCLE - 1
        )
        + 1
    )
    return F.date_from_unix_date(
        cycle_start + F.pmod(day + offset, F.lit(_DAYS_PER_CYCLE))
    ).cast("string")


def keyed_seed(key: str, *parts: Column) -> Column:
    """Hash ``parts`` so that computing the digest or verifying a guess requires the key."""
    inner_key, outer_key = (
        hmac.digest(key.encode(), label, "sha256").hex() for label in (b"in", b"out")
    )
    return F.sha2(
        F.concat(
            F.lit(outer_key), F.sha2(F.concat_ws("/", F.lit(inner_key), *parts), 256)
        ),
        256,
    )


def generate_candidate(
    key: str, kind: Column, entity: Column, seed: Column, attempt: int
) -> Column:
    """Generate a candidate surrogate for a canonical entity from ``seed``.

    Later attempts produce longer values, so retries end even if a format has too few unused values.
    """
    extra_length = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
    padded = F.concat(entity, F.lit("0" * extra_length))
    first_digit = _random_char(seed, F.lit(-1), F.lit("2345678"))
    number = F.overlay(_randomize_chars(padded, seed), first_digit, 1)
    return (
        F.when(kind == NAME, _surname_surrogate(entity, seed, extra_length))
        .when(kind == STREET, _street_surrogate(entity, seed, extra_length))
        .when(kind == "email", _email_surrogate(key, entity, seed, extra_length))
        .when(kind == "ipv4", _ipv4_surrogate(entity, seed, extra_length))
        .when(kind == "card", _card_surrogate(padded, seed))
        .when(kind == "iban", _iban_surrogate(padded, seed))
        .when(kind.isin("phone", "national_id"), number)
        .otherwise(
            _randomize_chars(padded, seed, is_hex=entity.rlike(r"\A[0-9A-Fa-f:-]+\z"))
        )
    )


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Z]", "")


def _random_int(seed: Column, index: Column | int, n: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(index)), F.lit(n)).cast("int")


def _random_char(seed: Column, index: Column, alphabet: Column) -> Column:
    return F.substring(alphabet, _random_int(seed, index, F.length(alphabet)) + 1, 1)


def _randomize_chars(
    value: Column, seed: Column, is_hex: Column | bool = False
) -> Column:
    """Replace each letter and digit with a random one from its alphabet, preserving punctuation."""

    def randomize_char(character: Column, index: Column) -> Column:
        alphabet = F.when(F.lit(is_hex) & character.between("a", "f"), "abcdef")
        alphabet = alphabet.when(F.lit(is_hex) & character.between("A", "F"), "ABCDEF")
        for pattern, letters in ALPHABETS.items():
            alphabet = alphabet.when(character.rlike(pattern), letters)
        alphabet = alphabet.when(
            character.rlike(r"[\p{L}\p{N}]"), string.ascii_lowercase
        )
        return F.coalesce(_random_char(seed, index, alphabet), character)

    return F.array_join(F.transform(F.split(value, ""), randomize_char), "")


def _email_surrogate(
    key: str, address: Column, seed: Column, extra_length: int
) -> Column:
    """Generate an email address, mapping domains consistently and keeping the top-level domain."""
    local_part = F.concat(F.substring_index(address, "@", 1), F.lit("0" * extra_length))
    domain, tld = (F.regexp_extract(address, r"@(.*)(\.[^.]*)", n) for n in (1, 2))
    new_domain = _randomize_chars(domain, keyed_seed(key, domain))
    return F.concat(_randomize_chars(local_part, seed), F.lit("@"), new_domain, tld)


def _ipv4_surrogate(address: Column, seed: Column, extra_length: int) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        if extra_length:
            return (
                _random_int(
                    seed,
                    index,
                    254 << max(0, extra_length - _FORMAT_PRESERVING_ATTEMPTS),
                )
                + 1
            )
        min_value, n = (
            F.lit(by_width)[F.length(octet) - 1]
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _random_int(seed, index, n)

    return F.array_join(
        F.transform(F.split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _card_surrogate(number: Column, seed: Column) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit * (2 - index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    payload = F.concat(
        F.left(number, F.lit(1)), _randomize_chars(F.substr(number, F.lit(3)), seed)
    )
    terms = F.transform(F.split(F.reverse(payload), "").cast("array<int>"), luhn_term)
    return F.concat(
        payload, F.pmod(-F.reduce(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10))
    )


def _iban_surrogate(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def accumulate_mod97(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    country = F.left(number, F.lit(2))
    account = _randomize_chars(F.substr(number, F.lit(5)), seed)
    remainder = F.reduce(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), accumulate_mod97
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _street_surrogate(address: Column, seed: Column, extra_length: int) -> Column:
    """Generate a synthetic address, preserving the street type and house number length."""
    preserved_words = f"{PARTICLES} {STREETS_AFTER_NAME} {STREETS_BEFORE_NAME}".split()

    def replace_word(word: Column, index: Column) -> Column:
        word_seed = F.concat(seed, index)
        first_digit = _random_char(word_seed, F.lit(-1), F.lit("123456789"))
        suffix = F.regexp_extract(word, rf"{any_of(STREET_SUFFIXES)}\z", 0)
        return (
            F.when(word.isin(preserved_words), word)
            .when(
                word.rlike(r"\d"),
                F.overlay(_randomize_chars(word, word_seed), first_digit, 1),
            )
            .otherwise(
                F.concat(
                    _surname_surrogate(
                        F.replace(word, suffix), word_seed, extra_length
                    ),
                    suffix,
                )
            )
        )

    return F.array_join(F.transform(F.split(address, " "), replace_word), " ")


def _surname_surrogate(name: Column, seed: Column, extra_syllables: int) -> Column:
    """Generate a pronounceable surname, preserving the script and, where detectable, the gender."""
    n_letters = 2 * (
        F.greatest(F.lit(2), (F.length(name) / 2).cast("int") - 1) + extra_syllables
    )

    def build_surname(
        consonants: str, vowels: str, masculine: str, feminine: str
    ) -> Column:
        def sample_letter(index: Column) -> Column:
            return _random_char(
                seed, index, F.when(index % 2 == 1, consonants).otherwise(vowels)
            )

        suffixes = F.split(
            F.when(name.rlike(_FEMININE_ENDING), feminine).otherwise(masculine), " "
        )
        stem = F.array_join(
            F.transform(F.sequence(F.lit(1), n_letters), sample_letter), ""
        )
        return F.initcap(
            F.concat(stem, suffixes[_random_int(seed, 0, F.size(suffixes))])
        )

    by_script = (
        F.when(name.rlike(rf"\p{{Is{s}}}"), build_surname(*p))
        for s, p in SURNAME_PARTS.items()
    )
    return F.coalesce(*by_script, build_surname(*SURNAME_PARTS["Latin"]))
