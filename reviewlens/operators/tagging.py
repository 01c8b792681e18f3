"""Tag comment text with the refactoring vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.keywords import (
    first_match_category,
    extract_matches,
    matches_any,
    find_matching_terms,
)
from reviewlens.functions.text import ascii_lower
from reviewlens.vocabulary import LABELS


def with_refactoring_flag(
    df: DataFrame, labels: Sequence[str] = LABELS, text_col: str = "body"
) -> DataFrame:
    """Add ``is_refactoring``, which is true if any label matches the text."""
    return df.withColumn("is_refactoring", matches_any(text_col, labels))


def filter_flagged(
    df: DataFrame, labels: Sequence[str] = LABELS, text_col: str = "body"
) -> DataFrame:
    """Return the rows whose text matches at least one label."""
    return df.where(matches_any(text_col, labels))


def with_category(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add ``category``, which is null for unflagged rows. Requires an ``is_refactoring`` column."""
    return df.withColumn(
        "category", F.when(F.col("is_refactoring"), first_match_category(text_col))
    )


def classify_flagged(
    df: DataFrame, labels: Sequence[str] = LABELS, text_col: str = "body"
) -> DataFrame:
    """Return the flagged rows with their first matching ``category``."""
    return filter_flagged(df, labels, text_col).withColumn(
        "category", first_match_category(text_col)
    )


def with_labels(
    df: DataFrame, labels: Sequence[str] = LABELS, text_col: str = "body"
) -> DataFrame:
    """Add ``labels`` (the matching labels, in the order given) and ``is_refactoring``.

    The text is scanned once; individual labels are then checked against the few extracted matches.
    """
    has_match = F.col("_found") != ""
    matched_labels = F.when(
        has_match, find_matching_terms("_found", "_lowered", labels)
    ).otherwise(F.array())
    return (
        df.withColumn("_found", F.array_join(extract_matches(text_col, labels), "\x00"))
        .withColumn("_lowered", ascii_lower("_found"))
        .withColumns({"labels": matched_labels, "is_refactoring": has_match})
        .drop("_found", "_lowered")
    )
