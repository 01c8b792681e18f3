"""Statistical inference on the differences between agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.authors import is_bot_type, is_human_type
from reviewlens.functions.numbers import wilson_interval
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.prevalence import (
    compute_category_distribution,
    count_comments,
)
from reviewlens.operators.statistics import (
    bootstrap_ratio,
    chi_square,
    fit_ridge_logistic,
)
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope


def human_prevalence_intervals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute refactoring prevalence in human comments per agent, with a 95% Wilson interval."""
    study = Study(spark, data_dir, scope)
    human_comments = study.comments.where(is_human_type("user_type"))
    comments = human_comments.select(
        "comment_id", REVIEW_KEY, "is_refactoring"
    ).distinct()
    n_flagged = F.col("n_flagged")
    n_comments = F.col("n_comments")
    ci_low, ci_high = wilson_interval(n_flagged, n_comments)
    return count_comments(study.on(study.agent_prs, comments), "agent").withColumns(
        {"share": n_flagged / n_comments, "ci_low": ci_low, "ci_high": ci_high}
    )


def bootstrap_prevalence_error(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Estimate the uncertainty of each agent's prevalence with a PR-level cluster bootstrap.

    Comments on the same PR are not independent, so a comment-level interval would be too narrow.
    """
    study = Study(spark, data_dir, scope)
    prs = study.pr_tallies(study.distinct_comments()).join(study.agent_prs, "pr_id")
    estimates = bootstrap_ratio(
        prs, "agent", "n_flagged", "n_comments", resamples, seed
    )
    return estimates.withColumnRenamed("n_units", "n_prs")


def agent_category_chi_square(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run a chi-square test of independence between agent and refactoring category."""
    study = Study(spark, data_dir, scope)
    comments = study.on(study.agent_prs, study.distinct_comments("category"))
    observed_counts = compute_category_distribution(
        comments.withColumn("n_comments", F.lit(1))
    )
    return chi_square(
        observed_counts, "agent", "category", "n_comments"
    ).withColumnsRenamed(
        {"n": "n_comments", "n_rows": "n_agents", "n_columns": "n_categories"}
    )


def agent_effect_regression(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each agent's odds of a refactoring comment, controlling for bot authors and language.

    Fits a ridge logistic regression with the first agent in scope as the reference category.
    """
    study = Study(spark, data_dir, scope)
    comments = study.on(
        study.agent_prs.join(study.repositories, "repo_id", "left"),
        study.distinct_comments(is_bot_type("user_type").alias("by_bot")),
    )
    features = {
        "intercept": F.lit(True),
        **{agent: F.col("agent") == agent for agent in scope.agents[1:]},
        "bot": F.col("by_bot"),
        **{
            language: F.col("language").eqNullSafe(language)
            for language in scope.languages
        },
    }
    grouped_counts = count_comments(comments.withColumns(features), *features)
    return fit_ridge_logistic(grouped_counts, list(features), "n_comments", "n_flagged")
