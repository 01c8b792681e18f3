"""Match lexicon terms against free text. See ``reviewlens.vocabulary`` for the term syntax.

Matching dominates the cost of most jobs, so each term list is compiled into a single regex that
scans the text word by word and rejects most words based on their first few letters.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import NOT_WORD, SPACE, WORD, or_empty
from reviewlens.vocabulary import (
    CATEGORY_RULES,
    LABELS,
    OTHER_CATEGORY,
    WHOLE_WORD_TERMS,
    WORD_STEMS,
)

_NEXT_WORD_PATTERN = f"{WORD}*{NOT_WORD}*"
_PREFILTER_LETTERS = 3


def matches_any(text: Column | str, terms: Iterable[str] = LABELS) -> Column:
    """Return whether any term matches the text; false for null."""
    return or_empty(text).rlike(_search_pattern(terms))


def extract_matches(text: Column | str, terms: Iterable[str] = LABELS) -> Column:
    """Extract the longest term match starting at each word, extended to the end of a word."""
    alternation = _alternation_pattern(terms)
    pattern = f"{_skip_until_pattern(alternation)}(?=({alternation}{WORD}*|)){_NEXT_WORD_PATTERN}"
    return F.array_remove(F.regexp_extract_all(or_empty(text), F.lit(pattern), 1), "")


def find_matching_terms(text: str, lowercase_col: str, terms: Iterable[str]) -> Column:
    """Return the terms that match the column ``text``, in the order given.

    Each term is evaluated separately, so this is best for short texts. ``lowercase_col`` must hold
    ``ascii_lower(text)``; it acts as a prefilter that avoids running the regex for most terms.
    """
    term_exprs = (
        f"if(contains({lowercase_col}, {_quote_sql_string(_literal_prefix(term))}) IS NOT FALSE"
        f" AND {text} RLIKE {_quote_sql_string(_search_pattern([term]))}, {_quote_sql_string(term)}, NULL)"
        for term in dict.fromkeys(terms)
    )
    return F.array_compact(
        F.expr(f"array({', '.join(term_exprs)})").cast("array<string>")
    )


def first_match_category(
    text: Column | str, rules: Mapping[str, Iterable[str]] = CATEGORY_RULES
) -> Column:
    """Return the first category in rule order with a matching term, or ``OTHER_CATEGORY``."""
    candidates = [
        F.when(matches_any(text, terms), name) for name, terms in rules.items()
    ]
    return F.coalesce(*candidates, F.lit(OTHER_CATEGORY))


def _search_pattern(terms: Iterable[str]) -> str:
    return rf"\A{_skip_until_pattern(_alternation_pattern(terms))}(?!\z)"


def _skip_until_pattern(pattern: str) -> str:
    return f"(?:(?!{pattern}){_NEXT_WORD_PATTERN})*+"


def _alternation_pattern(terms: Iterable[str]) -> str:
    """Build a regex alternation of the terms, grouped by first letter, longest phrase first."""
    terms = sorted(terms, key=lambda term: -len(re.findall(r"[\w*]+|\S", term)))
    if not terms:
        return "(?!)"
    suffixes_by_initial = defaultdict(list)
    for initial, *rest in map(_char_patterns, terms):
        suffixes_by_initial[initial].append("".join(rest))
    groups = "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )
    chars_by_position = list(zip(*map(_literal_prefix, terms)))[:_PREFILTER_LETTERS]
    excluded = (
        "".join(c for c in string.ascii_letters if c.lower() not in chars)
        for chars in chars_by_position
    )
    prefilter = "".join(f"[^ {letters}]" for letters in excluded)
    return f"(?={prefilter})(?iu:{groups})"


def _term_pattern(term: str) -> str:
    text = " ".join(WORD_STEMS.get(word, word) for word in term.lower().split())
    if not re.match(r"\w", text):
        raise ValueError(
            f"A term must start with a letter, digit or underscore, got {term!r}"
        )
    return text


def _literal_prefix(term: str) -> str:
    """Return the literal prefix shared by all matches of a term."""
    return re.match(r"[^* ]+", _term_pattern(term))[0]


def _char_patterns(term: str) -> list[str]:
    """Return one regex fragment for each character of a term."""
    text = _term_pattern(term)
    wildcards = {"*": f"{WORD}*", " ": f"{SPACE}+"}
    patterns = [wildcards.get(char) or re.escape(char) for char in text.rstrip("*")]
    return [*patterns, f"(?!{WORD})"] if text in WHOLE_WORD_TERMS else patterns


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
