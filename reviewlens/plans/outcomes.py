"""Queries that measure whether agents applied the suggested refactorings."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import join_labels
from reviewlens.functions.numbers import percent
from reviewlens.operators import detections, outcomes
from reviewlens.operators.prevalence import with_author_kind
from reviewlens.operators.tagging import classify_flagged, with_labels
from reviewlens.operators.timeline import FILL_RULES
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.session import run_concurrently
from reviewlens.sources.bundles import publish_bundle
from reviewlens.sources.detector_files import read_detector_folder
from reviewlens.sources.scratch import (
    materialize,
    materialize_as_table,
    new_scratch_path,
)
from reviewlens.vocabulary import EXPECTED_TYPES


def suggestion_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: classify each suggestion's outcome and publish the outcomes with their rates.

    A suggestion is confirmed if the detector found a refactoring of its file in a later commit,
    and unconfirmed if a later commit only changed the file. Without later commits it was either
    not applied or, if the PR was never merged, abandoned. Results that the detector jobs saved
    under the same ``output_dir`` are included.
    """
    output_dir = output_dir or new_scratch_path(spark, "outcomes")
    classified = materialize(
        _classify_suggestions(
            Study(spark, data_dir, scope.with_detections_in(output_dir))
        )
    )
    outputs = {
        "suggestion_outcomes": classified,
        "outcome_rates": outcomes.compute_outcome_rates(classified),
    }
    return publish_bundle(outputs, f"{output_dir}/outcomes").read("suggestion_outcomes")


def outcome_rates(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute suggestion outcome rates overall, per agent and per language."""
    return outcomes.compute_outcome_rates(
        _classify_suggestions(Study(spark, data_dir, scope))
    )


def outcomes_from_detector_folder(
    spark: SparkSession,
    data_dir: str,
    detector_folder: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: classify each suggestion's outcome using only the detections in ``detector_folder``.

    ``analysed`` indicates whether the folder has a document for the suggestion's PR. A commit-level
    file applies to every PR containing that commit. The outcomes are published with their rates,
    the cohort coverage and the names of unreadable files.
    """
    output_dir = output_dir or new_scratch_path(spark, "folder-outcomes")
    study = Study(spark, data_dir, scope)
    folder = detections.DetectorFolder(read_detector_folder(spark, detector_folder))
    pr_cols = ("agent", "language", "merged")
    prs = materialize(
        study.supported_prs.select("pr_id", "full_name", "number", *pr_cols)
    )
    documents = materialize_as_table(folder.pr_documents(prs))
    analysed_prs = documents.selectExpr("pr_id", "true AS is_analysed").distinct()
    study = study.narrowed_to(
        prs.select("pr_id", *pr_cols).join(analysed_prs, "pr_id", "left")
    )
    followups = study.followups(*pr_cols, "comment_path", "is_analysed")
    pr_commits = followups.commit_times().select("pr_id", "sha")
    refactorings = detections.explode_refactorings(documents, "pr_id").unionByName(
        detections.explode_refactorings(folder.commit_documents()).join(
            pr_commits, "sha"
        )
    )
    classified = outcomes.classify_outcomes_from_detections(
        followups, refactorings, study.table("pr_commit_details")
    )
    classified = materialize(
        classified.select(
            "comment_id", "pr_id", "agent", "language", "is_analysed", "classification"
        )
    )
    outputs = {
        "suggestion_outcomes": classified.selectExpr(
            "comment_id",
            "pr_id",
            "agent",
            "is_analysed IS TRUE AS analysed",
            "classification",
        ),
        "outcome_rates": outcomes.compute_outcome_rates(classified),
        "detection_coverage": detections.summarize_coverage(study.cohort),
        "unreadable_files": folder.unreadable(),
    }
    bundle = publish_bundle(outputs, f"{output_dir}/folder_outcomes")
    bundle.log("detection_coverage", "unreadable_files")
    return bundle.read("suggestion_outcomes")


def outcomes_by_fill_rule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: compare outcomes and their rates under forward and backward fill of commit times."""
    output_dir = output_dir or new_scratch_path(spark, "fill-rules")
    scope = scope.with_detections_in(output_dir)

    def classify_with_rule(rule: str) -> DataFrame:
        return materialize(
            _classify_suggestions(
                Study(spark, data_dir, replace(scope, fill_rule=rule))
            )
        )

    outcomes_by_rule = run_concurrently(
        spark, {rule: partial(classify_with_rule, rule) for rule in FILL_RULES}
    )
    forward, backward = (df.alias(rule) for rule, df in outcomes_by_rule.items())
    comparison_cols = ("n_followups", "classification")
    comparison = forward.join(backward, "comment_id").selectExpr(
        "comment_id",
        "forward.pr_id",
        "forward.agent",
        *(
            f"{rule}.{name} AS {name}_{rule}"
            for name in comparison_cols
            for rule in outcomes_by_rule
        ),
    )
    rates = {
        f"outcome_rates_{rule}": outcomes.compute_outcome_rates(df)
        for rule, df in outcomes_by_rule.items()
    }
    return publish_bundle(
        {"outcomes": comparison, **rates}, f"{output_dir}/fill_rules"
    ).read("outcomes")


def suggestion_control_comparison(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare how often files are refactored after a suggestion and after other comments.

    Only analysed PRs are included. The controls are unflagged comments on files with no suggestion.
    ``adjusted_risk_ratio`` is the Mantel-Haenszel risk ratio, stratified by repository.
    """
    study = Study(spark, data_dir, scope)
    file_keys = ["pr_id", "comment_path"]
    is_refactoring = F.col("is_refactoring")
    extra_cols = ("comment_path", "agent", "repo_id", "is_refactoring")
    followups = study.followups(*extra_cols, comments=study.comments)
    comments = outcomes.with_confirmation(followups.comments, followups, study.runs)
    count_conditions = {
        "n_suggestions": is_refactoring,
        "n_controls": ~is_refactoring,
        "n_suggestions_refactored": is_refactoring & F.col("is_confirmed"),
        "n_controls_refactored": ~is_refactoring & F.col("is_confirmed"),
    }
    n, m, a, c = map(F.col, count_conditions)
    analysed_prs = detections.run_results(
        followups.commented_prs.thin(study.runs)
    ).select("pr_id")
    file_counts = (
        comments.groupBy("agent", "repo_id", *file_keys)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(analysed_prs, "pr_id", "left_semi")
        .withColumn("n_controls", F.when(n > 0, 0).otherwise(m))
        .withColumn("n_controls_refactored", F.when(n > 0, 0).otherwise(c))
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_conditions]
    crude_ratio = F.try_divide(
        F.try_divide(F.sum(a), F.sum(n)), F.try_divide(F.sum(c), F.sum(m))
    )
    adjusted_ratio = F.try_divide(F.sum(a * (m / (n + m))), F.sum(c * (n / (n + m))))
    repo_counts = file_counts.groupBy("agent", "repo_id").agg(*sum_exprs)
    return repo_counts.groupBy("agent").agg(
        *sum_exprs,
        crude_ratio.alias("risk_ratio"),
        adjusted_ratio.alias("adjusted_risk_ratio"),
    )


def outcome_rates_by_request(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute outcome rates per request category and per author type (human or bot)."""
    study = Study(spark, data_dir, scope)
    dimensions = ("category", "declared_type")
    enriched_comments = with_author_kind(
        classify_flagged(study.untagged_comments, scope.labels)
    )
    followups = study.followups(
        "comment_path", "merged", *dimensions, comments=enriched_comments
    )
    classified = outcomes.classify_outcomes(
        followups, study.runs, study.table("pr_commit_details")
    )
    return outcomes.compute_outcome_rates(classified, dimensions)


def followup_detection_matches(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Match suggestions to later refactorings of the same file, as evidence they were applied."""
    study = Study(spark, data_dir, scope)
    return outcomes.match_followup_refactorings(
        study.followups("comment_path"), study.runs
    ).drop("submitted_at")


def semantic_match(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    expected_types: Mapping[str, Sequence[str]] = EXPECTED_TYPES,
) -> DataFrame:
    """Check whether each confirmed suggestion's detected refactoring is of the requested type."""
    study = Study(spark, data_dir, scope)
    labelled = with_labels(study.flagged_comments, list(expected_types))
    followups = study.followups("comment_path", "labels", comments=labelled)
    return outcomes.compare_refactoring_types(
        followups, study.runs, expected_types
    ).select(
        "comment_id",
        "pr_id",
        join_labels("labels").alias("mapped_labels"),
        join_labels("detected_types").alias("detected_types"),
        "is_semantic_match",
    )


def label_detected_types(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count suggestions by label and detected refactoring type, to help extend the expected types.

    ``pct`` is the percentage of the label's confirmed suggestions followed by that type.
    """
    study = Study(spark, data_dir, scope)
    labelled = with_labels(study.flagged_comments, scope.labels)
    followups = study.followups("comment_path", "labels", comments=labelled)
    # Append a null type to every suggestion, so that the null group holds each label's total.
    counts = (
        outcomes.compare_refactoring_types(followups, study.runs, {})
        .selectExpr(
            "explode(labels) AS label", "array_append(detected_types, NULL) AS types"
        )
        .selectExpr("label", "explode(types) AS type")
        .groupBy("label", "type")
        .agg(F.count("*").alias("n_suggestions"))
    )
    return (
        counts.withColumn(
            "n_confirmed", F.max("n_suggestions").over(Window.partitionBy("label"))
        )
        .dropna(subset="type")
        .withColumn("pct", percent("n_suggestions", "n_confirmed"))
    )


def prompted_refactoring_share(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the share of findings preceded by a suggestion, per agent and refactoring type."""
    study = Study(spark, data_dir, scope)
    n_prompted = F.count_if("is_prompted")
    return (
        outcomes.flag_prompted_findings(study.followups("comment_path"), study.runs)
        .join(study.supported_prs, "pr_id")
        .groupBy("agent", "type")
        .agg(
            F.count("*").alias("n_findings"),
            n_prompted.alias("n_prompted"),
            percent(n_prompted, F.count("*")).alias("pct_prompted"),
        )
    )


def study_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each agent's PRs at every funnel stage, from selection to a confirmed refactoring."""
    study = Study(spark, data_dir, scope)
    comments = materialize(study.distinct_comments("path"))
    followups = study.followups(
        "comment_path", comments=comments.where("is_refactoring")
    )
    suggestions_by_pr = (
        outcomes.with_confirmation(followups.comments, followups, study.runs)
        .groupBy("pr_id")
        .agg(
            F.min("submitted_at").alias("asked_at"),
            F.bool_or("is_confirmed").alias("confirmed"),
        )
    )
    latest_commit_times = (
        followups.commits.dropna(subset="commit_id")
        .groupBy("pr_id")
        .agg(F.max("committed_at").alias("committed_at"))
    )
    is_supported = F.col("language").isin(list(scope.languages))
    return (
        study.agent_prs.join(study.repositories, "repo_id", "left")
        .join(study.pr_tallies(comments), "pr_id", "left")
        .join(suggestions_by_pr, "pr_id", "left")
        .join(latest_commit_times, "pr_id", "left")
        .groupBy("agent")
        .agg(
            F.count("*").alias("n_prs"),
            F.count_if(is_supported).alias("n_java_python"),
            F.count_if(is_supported & (F.col("n_comments") > 0)).alias("n_commented"),
            F.count_if(is_supported & (F.col("n_flagged") > 0)).alias("n_flagged"),
            F.count_if(F.col("committed_at") > F.col("asked_at")).alias("n_followed"),
            F.count_if("confirmed").alias("n_confirmed"),
        )
    )


def _classify_suggestions(study: Study) -> DataFrame:
    followups = study.followups("agent", "language", "comment_path", "merged")
    classified = outcomes.classify_outcomes(
        followups, study.runs, study.table("pr_commit_details")
    )
    return classified.select(
        "comment_id",
        "pr_id",
        "agent",
        "language",
        "comment_path",
        "n_followups",
        "classification",
    )
