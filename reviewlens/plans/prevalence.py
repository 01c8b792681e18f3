"""Queries on the prevalence and categories of refactoring suggestions in review comments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import join_labels
from reviewlens.functions.numbers import percent
from reviewlens.functions.times import utc_month
from reviewlens.operators import prevalence
from reviewlens.operators.followups import filter_timestamped_comments
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.prevalence import (
    roll_up_counts,
    count_comments,
    with_author_kind,
)
from reviewlens.operators.tagging import classify_flagged, with_labels
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.bundles import publish_bundle
from reviewlens.sources.scratch import materialize, new_scratch_path


def tag_comments(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Tag every comment with its refactoring flag and matching labels."""
    tagged = with_labels(Study(spark, data_dir).untagged_comments, scope.labels)
    return tagged.select(
        "comment_id", "is_refactoring", join_labels("labels").alias("matched_keywords")
    )


def classify_comments(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Assign each flagged comment the category of the first matching rule."""
    comments = classify_flagged(Study(spark, data_dir).untagged_comments, scope.labels)
    return comments.select("comment_id", REVIEW_KEY, "path", "category")


def keyword_prevalence(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the share of comments, across all PRs, that match a refactoring keyword."""
    return prevalence.compute_prevalence(
        count_comments(Study(spark, data_dir, scope).comments)
    )


def prevalence_by_agent(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the primary metric: the share of comments that suggest a refactoring, per agent."""
    study = Study(spark, data_dir, scope)
    counts_by_review = count_comments(study.comments, REVIEW_KEY)
    return prevalence.compute_prevalence(
        study.on(study.agent_prs, counts_by_review), "agent"
    )


def category_distribution(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count flagged comments per refactoring category."""
    return prevalence.rank_categories(
        count_comments(Study(spark, data_dir, scope).comments, "category")
    )


def human_bot_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human and bot comments, showing mismatches between the login and the declared type."""
    comments = with_author_kind(Study(spark, data_dir).untagged_comments)
    return prevalence.compute_author_distribution(
        comments.withColumn("n_comments", F.lit(1))
    )


def agent_top_language_crosstab(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Cross-tabulate agents against the eight languages with the most refactoring comments."""
    study = Study(spark, data_dir, scope)
    return _compute_language_distribution(
        study, count_comments(study.comments, REVIEW_KEY)
    )


def monthly_prevalence_trend(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute prevalence per agent and review month, with previous-month and cumulative values."""
    study = Study(spark, data_dir, scope)
    reviews = filter_timestamped_comments(
        study.on(study.agent_prs, count_comments(study.distinct_comments(), REVIEW_KEY))
    )
    reviews_with_month = reviews.withColumn("month_start", utc_month("submitted_at"))
    monthly_counts = roll_up_counts(reviews_with_month, "agent", "month_start")
    agent_window = Window.partitionBy("agent").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(agent_window) == F.add_months(
        "month_start", -1
    )
    return monthly_counts.withColumn(
        "pct", percent("n_flagged", "n_comments")
    ).withColumns(
        {
            "previous_pct": F.when(is_consecutive, F.lag("pct").over(agent_window)),
            "cumulative_pct": percent(
                F.sum("n_flagged").over(agent_window),
                F.sum("n_comments").over(agent_window),
            ),
        }
    )


def prevalence_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: publish all prevalence metrics from a single scan of the comment text.

    Returns each agent's comment counts by category. The bundle also contains the overall
    prevalence, the category and author type distributions, and the language crosstab.
    """
    output_dir = output_dir or new_scratch_path(spark, "prevalence")
    study = Study(spark, data_dir, scope)
    comment_counts = materialize(
        count_comments(
            with_author_kind(study.comments),
            REVIEW_KEY,
            "category",
            "is_bot",
            "declared_type",
        )
    )
    outputs = {
        "agent_categories": prevalence.compute_category_distribution(
            study.on(study.agent_prs, comment_counts)
        ),
        "keyword_prevalence": prevalence.compute_prevalence(comment_counts),
        "category_distribution": prevalence.rank_categories(comment_counts),
        "human_bot_distribution": prevalence.compute_author_distribution(
            comment_counts
        ),
        "agent_top_language_crosstab": _compute_language_distribution(
            study, comment_counts
        ),
    }
    return publish_bundle(outputs, f"{output_dir}/prevalence").read("agent_categories")


def _compute_language_distribution(
    study: Study, comment_counts: DataFrame
) -> DataFrame:
    counts_with_language = study.on(
        study.agent_prs.join(study.repositories, "repo_id"), comment_counts
    )
    return prevalence.compute_top_language_distribution(
        counts_with_language, study.scope.agents
    )
