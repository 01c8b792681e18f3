"""Measure how often comments suggest a refactoring.

All metrics are derived from pre-aggregated counts, so the comment text needs only one scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.authors import declared_type, has_bot_login
from reviewlens.functions.numbers import percent, total
from reviewlens.operators.crosstabs import zero_filled_counts
from reviewlens.operators.ranking import top_n
from reviewlens.vocabulary import CATEGORIES

TOP_LANGUAGES = 8


def count_comments(comments: DataFrame, *dimensions: str) -> DataFrame:
    """Compute ``n_comments`` and ``n_flagged`` per group; requires an ``is_refactoring`` column."""
    return comments.groupBy(*dimensions).agg(
        F.count("*").alias("n_comments"),
        F.count_if("is_refactoring").alias("n_flagged"),
    )


def roll_up_counts(counts: DataFrame, *dimensions: str) -> DataFrame:
    """Re-aggregate comment counts by the given dimensions."""
    return counts.groupBy(*dimensions).agg(
        total("n_comments").alias("n_comments"), total("n_flagged").alias("n_flagged")
    )


def compute_prevalence(counts: DataFrame, *dimensions: str) -> DataFrame:
    """Compute total comments, flagged comments and the percentage flagged for each group."""
    return roll_up_counts(counts, *dimensions).select(
        *dimensions,
        F.col("n_comments").alias("total_comments"),
        F.col("n_flagged").alias("refactoring_comments"),
        percent("n_flagged", "n_comments").alias("percentage"),
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Rank each ``category`` by its number of flagged comments, most frequent first."""
    category_counts = counts.groupBy("category").agg(
        F.sum("n_flagged").alias("n_comments")
    )
    return top_n(
        category_counts.where("n_comments > 0"),
        [F.desc("n_comments"), "category"],
        len(CATEGORIES),
    )


def compute_category_distribution(counts: DataFrame) -> DataFrame:
    """Compute zero-filled category counts per ``agent``, with agent totals and percentages."""
    categorized = counts.fillna({"category": "unflagged"})
    filled_counts = zero_filled_counts(
        categorized, ["agent"], "category", [*CATEGORIES, "unflagged"], "n_comments"
    )
    agent_window = Window.partitionBy("agent")
    is_flagged = F.col("category") != "unflagged"
    return (
        filled_counts.withColumns(
            {
                "total_comments": F.sum("n_comments").over(agent_window),
                "refactoring_comments": F.sum(
                    F.when(is_flagged, F.col("n_comments"))
                ).over(agent_window),
            }
        )
        .where(is_flagged)
        .withColumns(
            {
                "prevalence_pct": percent("refactoring_comments", "total_comments"),
                "category_pct": percent("n_comments", "refactoring_comments"),
            }
        )
    )


def with_author_kind(comments: DataFrame) -> DataFrame:
    """Add ``is_bot``, inferred from the login, and ``declared_type``, taken from the user type."""
    return comments.withColumns(
        {
            "is_bot": has_bot_login("user_login"),
            "declared_type": declared_type("user_type"),
        }
    )


def compute_author_distribution(counts: DataFrame) -> DataFrame:
    """Compute the comment count and percentage of total per (``is_bot``, ``declared_type``)."""
    grand_total = F.sum(F.sum("n_comments")).over(Window.partitionBy())
    return counts.groupBy("is_bot", "declared_type").agg(
        F.sum("n_comments").alias("n_comments"),
        percent(F.sum("n_comments"), grand_total).alias("pct"),
    )


def compute_top_language_distribution(
    counts: DataFrame, agents: Sequence[str], n_languages: int = TOP_LANGUAGES
) -> DataFrame:
    """Compute zero-filled flagged comment counts per ``agent`` for the most flagged languages."""
    language_counts = (
        counts.where("language IS NOT NULL AND n_flagged > 0")
        .groupBy("language")
        .agg(
            F.sum("n_flagged").alias("n_flagged"),
            F.array(
                *(total("n_flagged", F.col("agent") == agent) for agent in agents)
            ).alias("each"),
        )
    )
    agent_counts = top_n(
        language_counts, [F.desc("n_flagged"), "language"], n_languages
    ).select(
        "language",
        F.col("position").alias("language_position"),
        F.explode(F.map_from_arrays(F.lit(list(agents)), "each")).alias(
            "agent", "n_comments"
        ),
    )
    return (
        agent_counts.withColumn(
            "present", F.max("n_comments").over(Window.partitionBy("agent")) > 0
        )
        .where("present")
        .select("agent", "language", "language_position", "n_comments")
    )
