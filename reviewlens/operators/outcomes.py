"""Classify suggestions by whether later commits applied them.

Only a later commit can apply a suggestion, so the latest timestamp at which each file was
refactored or changed is sufficient. Suggestions are joined to individual commits only in
``match_followup_refactorings``, which returns those pairs as evidence.

Suggestions are passed as ``FollowUps`` whose comments have a ``comment_path``, and detector output
as rows of ``detector_runs``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.numbers import percent
from reviewlens.operators.crosstabs import zero_filled_counts
from reviewlens.operators.detections import extract_refactorings
from reviewlens.operators.followups import FollowUps
from reviewlens.operators.skew import skew_join
from reviewlens.operators.time_joins import TimedRows, join_later_rows
from reviewlens.sources.scratch import materialize
from reviewlens.vocabulary import (
    ABANDONED,
    APPLIED_CONFIRMED,
    APPLIED_UNCONFIRMED,
    NOT_APPLIED,
    OUTCOMES,
)

_FILE_KEYS = ["pr_id", "comment_path"]


def with_confirmation(
    suggestions: DataFrame, followups: FollowUps, runs: DataFrame
) -> DataFrame:
    """Add ``is_confirmed``, which is true if a later commit refactors the commented file."""
    return _with_evidence_flags(
        suggestions, followups, {"is_confirmed": _get_refactored_files(followups, runs)}
    )


def classify_outcomes(
    followups: FollowUps, runs: DataFrame, changed_files: DataFrame
) -> DataFrame:
    """Return all suggestions with ``n_followups`` and a ``classification`` from ``OUTCOMES``."""
    refactorings = extract_refactorings(followups.commented_prs.thin(runs))
    return classify_outcomes_from_detections(followups, refactorings, changed_files)


def classify_outcomes_from_detections(
    followups: FollowUps, refactorings: DataFrame, changed_files: DataFrame
) -> DataFrame:
    """Like ``classify_outcomes``, but take the output of ``extract_refactorings`` instead of runs."""
    changes = followups.commented_prs.thin(changed_files).withColumnRenamed(
        "path", "comment_path"
    )
    evidence = {
        "is_confirmed": _explode_file_paths(refactorings),
        "is_changed": changes,
    }
    flagged = _with_evidence_flags(followups.counts(), followups, evidence)
    no_followup_outcome = F.when(F.col("merged"), NOT_APPLIED).otherwise(ABANDONED)
    classification = (
        F.when(F.col("n_followups") == 0, no_followup_outcome)
        .when(F.col("is_confirmed"), APPLIED_CONFIRMED)
        .when(F.col("is_changed"), APPLIED_UNCONFIRMED)
        .otherwise(NOT_APPLIED)
    )
    return flagged.withColumn("classification", classification).drop(*evidence)


def compute_outcome_rates(
    outcomes: DataFrame, dimensions: Sequence[str] = ("agent", "language")
) -> DataFrame:
    """Compute the count and percentage of all four outcomes, overall and per dimension value."""
    dimension_map = F.create_map(
        F.lit("all"),
        F.lit("all"),
        *(part for name in dimensions for part in (F.lit(name), name)),
    )
    keys = ["dimension", "group_value"]
    counts = (
        outcomes.groupBy(*dimensions, "classification")
        .agg(F.count("*").alias("n_comments"))
        .select(F.explode(dimension_map).alias(*keys), "classification", "n_comments")
    )
    filled_counts = zero_filled_counts(
        counts, keys, "classification", OUTCOMES, "n_comments"
    )
    group_total = F.sum("n_comments").over(Window.partitionBy(*keys))
    return filled_counts.withColumn("pct", percent("n_comments", group_total))


def match_followup_refactorings(followups: FollowUps, runs: DataFrame) -> DataFrame:
    """Return one row per suggestion and distinct refactoring of its file in a later commit."""
    evidence = materialize(
        _join_commit_times(followups, _get_refactored_files(followups, runs)).distinct()
    )
    join_inputs = TimedRows(followups.comments, "submitted_at"), TimedRows(
        evidence, "committed_at"
    )
    joined = join_later_rows(*join_inputs, _FILE_KEYS)
    return joined.select(*followups.comments.columns, "sha", "type", "description")


def compare_refactoring_types(
    followups: FollowUps, runs: DataFrame, expected_types: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return confirmed suggestions with ``detected_types`` and ``is_semantic_match``.

    Suggestions must have their matched ``labels``; ``expected_types`` maps each label to its
    refactoring types.
    """
    # The array size is bounded: one entry per refactoring type, and detectors have a fixed set.
    types_by_file = (
        _join_commit_times(followups, _get_refactored_files(followups, runs))
        .groupBy(*_FILE_KEYS, "type")
        .agg(F.max("committed_at").alias("last_at"))
        .groupBy(*_FILE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("type", "last_at"))).alias("types"))
    )
    later_types = F.filter(
        "types", lambda entry: entry["last_at"] > F.col("submitted_at")
    )["type"]
    is_match = F.lit(False)
    for label, type_names in expected_types.items():
        is_match |= F.array_contains("labels", label) & F.arrays_overlap(
            "later", F.lit(list(type_names))
        )
    return (
        skew_join(followups.comments, types_by_file, _FILE_KEYS, "inner")
        .withColumn("later", later_types)
        .where("size(later) > 0")
        .select(
            *followups.comments.columns,
            F.array_remove("later", "").alias("detected_types"),
            is_match.alias("is_semantic_match"),
        )
    )


def flag_prompted_findings(followups: FollowUps, runs: DataFrame) -> DataFrame:
    """Return distinct (PR, commit, type) findings with an ``is_prompted`` flag.

    The flag is true if a suggestion on one of the affected files preceded the commit.
    """
    refactorings = extract_refactorings(runs).where("sha != '' AND type != ''")
    first_comment_times = followups.comments.groupBy(*_FILE_KEYS).agg(
        F.min("submitted_at").alias("asked_at")
    )
    timestamped = _join_commit_times(
        followups, _explode_file_paths(refactorings), "left"
    )
    is_prompted = F.coalesce(F.col("committed_at") > F.col("asked_at"), F.lit(False))
    return (
        skew_join(timestamped, first_comment_times, _FILE_KEYS, "left")
        .groupBy("pr_id", "sha", "type")
        .agg(F.bool_or(is_prompted).alias("is_prompted"))
    )


def _explode_file_paths(refactorings: DataFrame) -> DataFrame:
    path = F.explode_outer(F.array_union("left_files", "right_files"))
    return refactorings.select(
        "pr_id", "sha", "type", "description", path.alias("comment_path")
    )


def _join_commit_times(
    followups: FollowUps, df: DataFrame, how: str = "inner"
) -> DataFrame:
    return skew_join(df, followups.commit_times(), ["pr_id", "sha"], how)


def _get_refactored_files(followups: FollowUps, runs: DataFrame) -> DataFrame:
    return _explode_file_paths(extract_refactorings(followups.commented_prs.thin(runs)))


def _with_evidence_flags(
    suggestions: DataFrame, followups: FollowUps, evidence: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one flag per evidence table, true if it lists the commented file in a later commit."""
    files = reduce(
        DataFrame.union,
        (
            df.select(*_FILE_KEYS, "sha", F.lit(flag).alias("flag"))
            for flag, df in evidence.items()
        ),
    )
    max_times = (
        F.max(F.when(F.col("flag") == flag, F.col("committed_at"))) for flag in evidence
    )
    latest = (
        _join_commit_times(followups, files)
        .groupBy(*_FILE_KEYS)
        .agg(F.array(*max_times).alias("_latest"))
    )
    flags = {
        flag: F.coalesce(F.col("_latest")[index] > F.col("submitted_at"), F.lit(False))
        for index, flag in enumerate(evidence)
    }
    return (
        skew_join(suggestions, latest, _FILE_KEYS, "left")
        .withColumns(flags)
        .drop("_latest")
    )
