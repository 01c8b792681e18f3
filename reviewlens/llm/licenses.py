"""Detect license statements with ordered signature rules.

The rules are defined in ``license_rules.txt``. A keyword prefilter limits regex matching to the
few texts that contain a rule's keywords. The scan runs map-side, with no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reviewlens.llm.frames import (
    restore_input_columns,
    stash_input_columns,
    text_column,
    make_text_udf,
)
from reviewlens.llm.tokens import (
    lengths_to_offsets,
    dictionary_encode_words,
    normalize_ascii,
)

# Confidence for each evidence type, ordered from highest to lowest priority.
CONFIDENCE = {
    "denial": 0.0,
    "tag": 1.0,
    "wording": 0.97,
    "address": 0.93,
    "version": 0.9,
    "name": 0.75,
    "hint": 0.4,
}
PATTERN_MACROS = {
    "{L}": "(?:licen[cs]e[sd]?)",
    "{V}": "(?:version |ver |v ?)?",
    "{SPDX}": "spdx license identifier",
    "{CC}": "(?:cc|creative commons)",
    "{NC}": "(?:nc|non ?commercial)",
    "{ND}": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "{SA}": "(?:sa|share ?alike)",
    "{ANY}": r"(?:\S+ ){0,12}?",
}
_GROUP_OF_WHOLE_WORDS = r"(?<![^ ])(?:\(\?:(?:[^()|]* \|)*[^()|]* \)(?:\{[\d,]+\})?\??)+|\(\?: [^()|]*\)\?(?![^ ])"
_DETECTIONS_SCHEMA = (
    "array<struct<label string, rule string, start long, end long, confidence double,"
    " suppressed boolean>>"
)


class Rule(NamedTuple):
    """A signature with the ``label`` it assigns (None for a denial) and its ``evidence`` type."""

    label: str | None
    evidence: str
    signature: str

    @property
    def expression(self) -> str:
        """The signature regex with its macros expanded."""
        return re.sub(
            r"\{[A-Z]+\}", lambda match: PATTERN_MACROS[match[0]], self.signature
        )

    @property
    def keywords(self) -> list[bytes]:
        """The words that every match must contain, longest first."""
        stripped, n_replaced = re.sub(_GROUP_OF_WHOLE_WORDS, "", self.expression), 1
        while n_replaced:
            stripped, n_replaced = re.subn(
                r"\([^()]*\)|\[[^\[\]]*\]| [?*]", ".", stripped
            )
        words = {
            word for word in stripped.split(" ") if not re.search(r"[?*+.{}\\]", word)
        }
        if not words or "|" in stripped:
            raise ValueError(
                f"The signature {self.signature!r} needs a word that is always there"
            )
        return sorted(
            (word.encode() for word in words), key=lambda word: (-len(word), word)
        )


class _Signature(NamedTuple):
    rule: Rule
    priority: int
    keywords: list[int]
    pattern: re.Pattern


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the format of ``license_rules.txt``."""
    rules, evidence = [], "name"
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            evidence = line.strip("[]")
        elif line and not line.startswith("#"):
            label, signature = line.split(maxsplit=1)
            rules.append(Rule(None if label == "-" else label, evidence, signature))
    return rules


def default_rules() -> list[Rule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def with_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, ``detections``, ``labels`` and ``score``.

    A detection holds its label, rule, confidence and word span, from ``start`` to ``end``
    (exclusive). It is ``suppressed`` if it overlaps an unsuppressed detection of higher priority,
    or is contained in one of equal priority; ties on the same span go to the earlier rule.
    ``labels`` holds the sorted labels of the unsuppressed detections, and ``score`` is their
    maximum confidence.

    Null and blank texts have no words, no detections and score 0. Rows are scanned independently,
    so duplicate rows get identical results, and empty input produces empty output.
    """
    rules = default_rules() if rules is None else rules
    keyword_ids: dict[bytes, int] = {}
    signatures = [
        _Signature(
            rule,
            len(CONFIDENCE) - list(CONFIDENCE).index(rule.evidence),
            [keyword_ids.setdefault(word, len(keyword_ids)) for word in rule.keywords],
            re.compile(f" (?:{rule.expression})(?= )".encode()),
        )
        for rule in rules
    ]
    arrow_type = to_arrow_type(DataType.fromDDL(_DETECTIONS_SCHEMA))
    scan = partial(
        _scan, signatures=signatures, keywords=keyword_ids, arrow_type=arrow_type
    )
    scan = make_text_udf(scan, f"n_words long, detections {_DETECTIONS_SCHEMA}")
    scanned_df = stash_input_columns(docs, found=scan(text_column())).select(
        "*", "found.*"
    )
    unsuppressed = F.filter("detections", lambda d: ~d["suppressed"])
    score = F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0))
    scored_df = scanned_df.withColumns(
        {"labels": distinct_labels(unsuppressed), "score": score}
    )
    return restore_input_columns(scored_df, "n_words", "detections", "labels", "score")


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels of an array of detections."""
    return F.sort_array(F.array_distinct(F.array_compact(detections["label"])))


def _scan(
    texts: pa.StringArray,
    signatures: Sequence[_Signature],
    keywords: Mapping[bytes, int],
    arrow_type: pa.DataType,
) -> pa.StructArray:
    words, vocabulary = dictionary_encode_words(normalize_ascii(texts))
    keyword_ids = pd.Index(list(keywords), dtype=object).get_indexer(vocabulary)
    hits = words.where(keyword_ids[words.values] >= 0)
    has_keyword = np.zeros((len(keywords), len(texts)), bool)
    has_keyword[keyword_ids[hits.values], hits.owners()] = True
    candidates_by_text: dict[int, list[_Signature]] = {}
    for signature in signatures:
        for text_idx in np.flatnonzero(has_keyword[signature.keywords].all(axis=0)):
            candidates_by_text.setdefault(text_idx, []).append(signature)

    detections = [[] for _ in range(len(texts))]
    widths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 1
    for text_idx, candidates in candidates_by_text.items():
        codes = words.at(text_idx)
        normalized = b" ".join([b"", *vocabulary[codes], b""])
        detections[text_idx] = _resolve_matches(
            normalized, lengths_to_offsets(widths[codes]), candidates
        )
    columns = [words.lengths(), pa.array(detections, arrow_type)]
    return pa.StructArray.from_arrays(columns, ["n_words", "detections"])


def _resolve_matches(
    text: bytes, space_offsets: np.ndarray, signatures: Sequence[_Signature]
) -> list[tuple]:
    """Match the signatures and resolve overlaps by priority, then span length, then rule order."""
    matches = [
        (signature, *np.searchsorted(space_offsets, match.span()).tolist())
        for signature in signatures
        for match in signature.pattern.finditer(text)
    ]
    matches.sort(key=lambda match: (-match[0].priority, match[1] - match[2]))
    covering_priority, covering_end = np.zeros((2, len(space_offsets)), np.int64)
    detections = []
    for (rule, priority, _, _), start, end in matches:
        suppressed = bool(
            covering_end[start] >= end or covering_priority[start:end].max() > priority
        )
        if not suppressed:
            covering_priority[start:end] = priority
            covering_end[start:end] = np.maximum(covering_end[start:end], end)
        confidence = CONFIDENCE[rule.evidence]
        detections.append(
            (rule.label, rule.signature, start, end, confidence, suppressed)
        )
    return sorted(detections, key=lambda detection: detection[2])
