"""Column functions for arrays of lexicon labels."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import or_empty, strip
from reviewlens.vocabulary import LEXICON, OTHER_CATEGORY, OTHER_TYPE, Keyword

LABEL_SEPARATOR = ";"
CLASS_SEPARATOR = " | "


def split_labels(text: Column | str) -> Column:
    """Split a delimited string into trimmed labels, dropping blanks and keeping duplicates."""
    parts = F.split(or_empty(text), LABEL_SEPARATOR)
    return F.array_remove(F.transform(parts, strip), "")


def join_labels(labels: Column | str) -> Column:
    """Join labels into a delimited string."""
    return F.array_join(labels, LABEL_SEPARATOR)


def primary_label(labels: Column | str) -> Column:
    """Return the first label, or an empty string if there is none."""
    return or_empty(F.get(labels, 0))


def label_categories(
    labels: Column | str, lexicon: Sequence[Keyword] = LEXICON
) -> Column:
    """Return the distinct categories of the labels, in first-seen order."""
    return _map_labels(
        labels, {entry.label: entry.category for entry in lexicon}, OTHER_CATEGORY
    )


def label_types(labels: Column | str, lexicon: Sequence[Keyword] = LEXICON) -> Column:
    """Return the distinct refactoring types of the labels, in first-seen order."""
    return _map_labels(
        labels, {entry.label: entry.type for entry in lexicon}, OTHER_TYPE
    )


def join_classes(classes: Column | str, default: str) -> Column:
    """Join categories or types into a display string, or return ``default`` if there are none."""
    return F.coalesce(
        F.nullif(F.array_join(classes, CLASS_SEPARATOR), F.lit("")), F.lit(default)
    )


def _map_labels(
    labels: Column | str, mapping: Mapping[str, str], default: str
) -> Column:
    lookup = F.from_json(F.lit(json.dumps(mapping)), "map<string, string>")
    mapped = F.transform(
        labels,
        lambda label: F.coalesce(F.try_element_at(lookup, label), F.lit(default)),
    )
    return F.array_distinct(mapped)
