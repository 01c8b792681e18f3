"""Filter pull requests and join along the foreign keys comment -> review -> PR -> repository."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.vocabulary import AGENTS, LANGUAGES

REVIEW_KEY = "pull_request_review_id"
JOIN_KEYS = ("id", REVIEW_KEY, "pr_id", "repo_id")

Suffixes = tuple[str, str]


def filter_by_agent(prs: DataFrame, agents: Sequence[str] = AGENTS) -> DataFrame:
    """Return the pull requests whose agent exactly matches one of ``agents``."""
    return prs.where(F.col("agent").isin(list(agents)))


def filter_by_language(
    repositories: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Return the id, language and name of repositories that exactly match one of ``languages``."""
    filtered = repositories.where(F.col("language").isin(list(languages)))
    return filtered.select("id", "language", "full_name")


def join_comments(comments: DataFrame, reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Inner join comments to their reviews and PRs, keeping all columns."""
    return _join_comments_to_prs(
        comments, reviews, prs, "inner", ("_comment", "_review"), ("_review", "_pr")
    )


def left_join_comments(
    comments: DataFrame, reviews: DataFrame, prs: DataFrame
) -> DataFrame:
    """Left join comments to their reviews and PRs, with nulls where there is no match."""
    suffixes = ("_review_comment", "_review"), ("_comment", "_pr")
    return _join_comments_to_prs(comments, reviews, prs, "left", *suffixes)


def join_repositories(prs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Inner join PRs to their repositories, keeping all columns."""
    joined = prs.alias("pr").join(
        repositories.alias("repo"), F.expr("pr.repo_id = repo.id")
    )
    return joined.toDF(
        *_suffix_overlapping_columns(
            prs.columns, repositories.columns, ("_pr", "_repo")
        )
    )


def _join_comments_to_prs(
    comments: DataFrame,
    reviews: DataFrame,
    prs: DataFrame,
    how: str,
    review_suffixes: Suffixes,
    pr_suffixes: Suffixes,
) -> DataFrame:
    """Join reviews to PRs before joining comments, so comment bodies are shuffled only once.

    Name collisions are resolved between comments and reviews first, then between those and PRs.
    """
    reviews_with_prs = reviews.alias("review").join(
        prs.alias("pr"), F.expr("review.pr_id = pr.id"), how
    )
    joined = comments.alias("own").join(
        reviews_with_prs, F.expr(f"own.{REVIEW_KEY} = review.id"), how
    )
    comment_review_cols = _suffix_overlapping_columns(
        comments.columns, reviews.columns, review_suffixes
    )
    return joined.toDF(
        *_suffix_overlapping_columns(comment_review_cols, prs.columns, pr_suffixes)
    )


def _suffix_overlapping_columns(
    left: list[str], right: list[str], suffixes: Suffixes
) -> list[str]:
    """Return the left and right column names, adding each side's suffix to overlapping names."""
    overlapping = set(left) & set(right)
    return [
        name + suffix if name in overlapping else name
        for columns, suffix in zip((left, right), suffixes)
        for name in columns
    ]
