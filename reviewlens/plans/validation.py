"""Validate the keyword classifier against human annotations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.numbers import ratio_or_zero, total
from reviewlens.functions.text import named
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.ranking import stratified_sample
from reviewlens.operators.tagging import with_labels
from reviewlens.operators.validation import (
    cohen_kappa,
    confusion_matrix,
    join_comment_verdicts,
    aggregate_verdicts,
)
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.bundles import publish_bundle
from reviewlens.sources.conform import resolve_column
from reviewlens.sources.csv import read_text_csv
from reviewlens.sources.schemas import VERDICT_COLUMNS
from reviewlens.sources.scratch import materialize, new_scratch_path
from reviewlens.sources.tables import read_table
from reviewlens.sources.versions import VersionedFolder


def annotation_sample_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    per_class: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Job: export a stratified sample of flagged and unflagged comments for manual annotation."""
    output_dir = output_dir or new_scratch_path(spark, "annotation-sample")
    study = Study(spark, data_dir, scope)
    comment_flags = study.distinct_comments().select("comment_id", "is_refactoring")
    sampled_ids = stratified_sample(
        comment_flags, "is_refactoring", "comment_id", per_class, seed
    )
    bodies = study.untagged_comments.select("comment_id", "body")
    sample = materialize(F.broadcast(sampled_ids).join(bodies, "comment_id").distinct())
    exports = {
        name: sample.where(F.col("is_refactoring") == flag).select("comment_id", "body")
        for name, flag in (
            ("validation_positive", True),
            ("validation_negative", False),
        )
    }
    publish_bundle(exports, f"{output_dir}/annotation_sample", "csv")
    return sample


def keyword_validation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Score the keyword flag against consensus labels: confusion matrix, precision, recall, F1."""
    study = Study(spark, data_dir, scope)
    return _evaluate_comment_predictions(study, study.table("comment_annotations"))


def score_labelled_csv(
    spark: SparkSession, data_dir: str, sheet: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Job: score the keyword flag against a hand-labelled CSV with a ``Consensus Final`` column.

    A sheet of PRs, known by its column ``comments_with_keywords``, is scored from its own fields.
    A sheet of comments is linked to the comments by ``comment_id``. ``sheet`` is a file, a folder
    of files, or the ``annotation_sample`` folder once the column has been added to its files.
    """
    records = read_text_csv(spark, VersionedFolder(spark, sheet).current() or sheet)
    verdict_col = resolve_column(records, VERDICT_COLUMNS, sheet)
    key = resolve_column(records, ["comments_with_keywords", "comment_id"], sheet)
    labels = materialize(
        records.select(key, named(verdict_col).alias("consensus_final"))
    )
    if key == "comment_id":
        annotations = labels.withColumn(key, F.col(key).try_cast("long"))
        sheet_type = "comments"
        scores = _evaluate_comment_predictions(
            Study(spark, data_dir, scope), annotations
        )
    else:
        predicted = F.coalesce(F.col(key).try_cast("decimal(38, 9)") > 0, F.lit(False))
        verdicts = aggregate_verdicts(
            labels.withColumn("predicted", predicted), "predicted"
        )
        sheet_type = "prs"
        scores = confusion_matrix(verdicts)
    n_records = F.lit(labels.count()).cast("long")
    return scores.select(
        F.lit(sheet_type).alias("sheet"), n_records.alias("n_records"), "*"
    )


def corrected_prevalence(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate refactoring-request prevalence per agent, corrected using manual annotations.

    Flagged and unflagged comments form two strata, with the annotated comments as each stratum's
    sample. The estimate is null unless the agent has an annotated comment in both strata.
    """
    study = Study(spark, data_dir, scope)
    labels = aggregate_verdicts(study.table("comment_annotations"))
    comments = study.distinct_comments().join(labels, "comment_id", "left")
    strata = {"flagged": F.col("is_refactoring"), "unflagged": ~F.col("is_refactoring")}
    strata = {
        name: F.when(cond, F.col("actual").cast("int")) for name, cond in strata.items()
    }
    by_agent = study.on(study.agent_prs, comments).groupBy("agent")
    w, (p1, p0) = F.avg(F.col("is_refactoring").cast("int")), map(
        F.avg, strata.values()
    )
    n1, n0 = map(F.count, strata.values())
    share = w * p1 + (1 - w) * p0
    variance = F.try_divide(w**2 * p1 * (1 - p1), n1) + F.try_divide(
        (1 - w) ** 2 * p0 * (1 - p0), n0
    )
    return by_agent.agg(
        F.count("*").alias("n_comments"),
        w.alias("flagged_share"),
        *(
            F.count(sample).alias(f"n_labelled_{name}")
            for name, sample in strata.items()
        ),
        share.alias("corrected_share"),
        F.sqrt(variance).alias("std_error"),
        F.when(share == 0, 0.0)
        .otherwise(F.try_divide(w * p1, share))
        .alias("corrected_recall"),
    )


def pr_keyword_validation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Score the keyword flag at the PR level, the grain at which the cohort is selected.

    Only annotated comments are considered. A PR is predicted positive if any of them is flagged,
    and is an actual positive if any has a positive consensus label.
    """
    study = Study(spark, data_dir, scope)
    annotations = study.table("comment_annotations")
    verdicts = join_comment_verdicts(
        study.comments, annotations, REVIEW_KEY, "is_refactoring"
    )
    actual = F.max("n_yes") > 0
    prs = (
        verdicts.join(study.reviews, REVIEW_KEY)
        .groupBy("pr_id")
        .agg(
            F.bool_or("is_refactoring").alias("predicted"),
            actual.cast("int").alias("n_yes"),
            (~actual).cast("int").alias("n_no"),
        )
    )
    return confusion_matrix(prs)


def cohort_threshold_validation(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    thresholds: Sequence[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Evaluate cohort selection thresholds against PR-level annotations.

    The cohort includes any PR with a flagged comment. Each row scores the rule "at least
    ``min_flagged`` distinct flagged comments", showing the precision/recall trade-off of stricter
    thresholds. PRs without comments are never selected, and unknown PRs are excluded.
    """
    study = Study(spark, data_dir, scope)
    verdicts = aggregate_verdicts(study.table("pr_annotations"), "pr_id").join(
        study.prs, "pr_id", "left_semi"
    )
    pr_counts = verdicts.join(
        study.pr_tallies(study.distinct_comments()), "pr_id", "left"
    )
    pr_thresholds = pr_counts.withColumn(
        "min_flagged", F.explode(F.lit(sorted(set(thresholds))))
    )
    meets_threshold = F.coalesce("n_flagged", F.lit(0)) >= F.col("min_flagged")
    return confusion_matrix(
        pr_thresholds.withColumn("predicted", meets_threshold), "min_flagged"
    )


def label_precision(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Score each keyword label against the human consensus to find sources of false positives."""
    study = Study(spark, data_dir, scope)
    labelled = with_labels(study.untagged_comments, scope.labels)
    label_sets = materialize(
        join_comment_verdicts(labelled, study.table("comment_annotations"), "labels")
        .groupBy("labels")
        .agg(
            F.sum(F.col("n_yes") + F.col("n_no")).alias("n"),
            F.sum("n_yes").alias("n_yes"),
        )
    )
    matched = label_sets.selectExpr(
        "*", "explode(labels) AS label", "size(labels) = 1 AS sole"
    )
    all_labels = spark.range(1).select(
        F.explode(F.lit(list(scope.labels))).alias("label")
    )
    is_sole_label = F.col("sole")
    return (
        matched.unionByName(all_labels, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            total("n").alias("n_matched"),
            total("n_yes").alias("n_true"),
            total("n", is_sole_label).alias("n_sole"),
            total("n_yes", is_sole_label).alias("n_sole_true"),
        )
        .withColumns(
            {
                "precision": ratio_or_zero("n_true", "n_matched"),
                "recall": ratio_or_zero(
                    "n_true", label_sets.agg(F.sum("n_yes")).scalar()
                ),
            }
        )
    )


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater agreement (Cohen's kappa) between the two annotators."""
    return cohen_kappa(read_table(spark, data_dir, "comment_annotations"))


def _evaluate_comment_predictions(study: Study, annotations: DataFrame) -> DataFrame:
    predicted = F.col("is_refactoring").alias("predicted")
    return confusion_matrix(
        join_comment_verdicts(study.comments, annotations, predicted)
    )
