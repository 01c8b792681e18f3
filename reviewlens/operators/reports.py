"""Format rollups as output tables for the comment reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators import rollups
from reviewlens.operators.crosstabs import pivot_counts, zero_filled_counts
from reviewlens.operators.ranking import most_frequent, with_position
from reviewlens.vocabulary import LEXICON, OTHER_CATEGORY

TOP_LABELS = 10

PR_TYPE_COLUMNS = (
    "pr_id",
    "agent",
    "repo_full_name",
    "pr_number",
    "html_url",
    "has_keyword_match",
    "matched_keywords",
    "categories",
    "type_refactoring",
    "comment_previews",
)

# Map each report caption to its source rollup column.
_SUMMARY_TOTALS = {
    "Nombre de PR uniques": "pr_count",
    "Nombre de commentaires": "total_comments",
    "Commentaires avec mot-cle detecte": "comments_with_keywords",
}
_SUMMARY_AUTHORS = {
    "Commentaires humains": "human_comments",
    "Commentaires bots": "bot_comments",
}
_SUMMARY_PER_AGENT = {" - PR": "pr_count", " - commentaires": "total_comments"}
_INDICATOR_TOTALS = {
    "PR uniques": "pr_count",
    "Commentaires": "total_comments",
    "Commentaires humains (%)": "pct_human_comments",
    "Commentaires bots (%)": "pct_bot_comments",
    "PR avec au moins un mot-cle (%)": "pct_prs_with_keywords",
}
_INDICATOR_PER_AGENT = {
    **_SUMMARY_PER_AGENT,
    " - % humains": "pct_human_comments",
    " - moyenne comm./PR": "avg_comments_per_pr",
}


def rank_agents(agent_rollup: DataFrame) -> DataFrame:
    """Add a ``position`` to the agent rollup, ranked by descending PR count."""
    report_df = agent_rollup.drop("prs_with_keywords")
    ranked = with_position(report_df, [F.desc("pr_count"), "agent"])
    return ranked.select("agent", F.col("position").cast("int"), *report_df.columns[1:])


def build_summary(comments: DataFrame, agent_rollup: DataFrame) -> DataFrame:
    """Build a numbered table of totals, per-agent metrics and the most frequent labels."""
    overall = rollups.aggregate_overall(agent_rollup)
    top_labels = most_frequent(
        rollups.explode_labels(comments), "label", TOP_LABELS, "mentions"
    )
    sections = {
        "Global": _unpivot_metrics(overall, _SUMMARY_TOTALS),
        "Auteurs": _unpivot_metrics(overall, _SUMMARY_AUTHORS),
        "Par agent": _unpivot_metrics(agent_rollup, _SUMMARY_PER_AGENT, "agent"),
        "Top mots-cles": _unpivot_metrics(
            top_labels, {"": "mentions"}, "label", largest_first="mentions"
        ),
    }
    return _union_numbered_sections(sections, "metric")


def build_indicators(comments: DataFrame, agent_rollup: DataFrame) -> DataFrame:
    """Build a numbered table of the main indicators: overall, per agent and per category."""
    categories = rollups.aggregate_by_category(comments)
    sections = {
        "Vue globale": _unpivot_metrics(
            rollups.aggregate_overall(agent_rollup), _INDICATOR_TOTALS
        ),
        "Par agent": _unpivot_metrics(
            agent_rollup, _INDICATOR_PER_AGENT, "agent", largest_first="pr_count"
        ),
        "Categories": _unpivot_metrics(
            categories,
            {"": "n_comments"},
            "refactoring_category",
            largest_first="n_comments",
        ),
    }
    return _union_numbered_sections(sections, "dimension")


def build_category_grid(counts: DataFrame) -> DataFrame:
    """Return zero-filled counts for every combination of the categories and agents present."""
    category_col = "refactoring_category"
    categories = sorted({keyword.category for keyword in LEXICON} | {OTHER_CATEGORY})
    grid = zero_filled_counts(counts, ["agent"], category_col, categories, "n_comments")
    observed_categories = F.broadcast(counts.select(category_col).distinct())
    return grid.join(observed_categories, category_col, "left_semi")


def pivot_categories_by_agent(counts: DataFrame) -> DataFrame:
    """Pivot category counts to one column per agent; see ``build_category_grid`` for long format."""
    agents = sorted(row.agent for row in counts.select("agent").distinct().collect())
    pivoted = pivot_counts(
        counts, ["refactoring_category"], "agent", agents, "n_comments"
    )
    return pivoted.orderBy("refactoring_category")


def _unpivot_metrics(
    df: DataFrame,
    caption_to_col: Mapping[str, str],
    subject_col: str | None = None,
    largest_first: str | None = None,
) -> DataFrame:
    """Unpivot metrics to one row per input row and caption, with its subject and sort key."""
    subject = F.col(subject_col) if subject_col else F.lit("")
    sort_key = -F.col(largest_first) if largest_first else F.lit(0).cast("long")
    metric_map = F.map_from_arrays(
        F.lit(list(caption_to_col)), F.array(*caption_to_col.values())
    )
    return df.select(
        sort_key.alias("weight"),
        subject.alias("subject"),
        F.posexplode(metric_map).alias("line", "caption", "value"),
    )


def _union_numbered_sections(
    sections: Mapping[str, DataFrame], caption_col: str
) -> DataFrame:
    section_dfs = [
        df.withColumns({"part": F.lit(index), "section": F.lit(section)})
        for index, (section, df) in enumerate(sections.items())
    ]
    numbered = with_position(
        reduce(DataFrame.union, section_dfs), ["part", "weight", "subject", "line"]
    )
    caption = F.concat("subject", "caption").alias(caption_col)
    return numbered.select(F.col("position").cast("int"), "section", caption, "value")
