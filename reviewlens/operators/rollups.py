"""Aggregate tagged comments by pull request, agent and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.authors import is_bot_type, is_human_type
from reviewlens.functions.labels import (
    join_classes,
    label_categories,
    label_types,
    primary_label,
    split_labels,
)
from reviewlens.functions.numbers import round_half_even, rounded_percent, total
from reviewlens.functions.text import comment_preview, strip
from reviewlens.functions.urls import pull_request_number, repository_name
from reviewlens.operators.running import RunningSum, with_window_measures
from reviewlens.operators.skew import HotKeys
from reviewlens.sources.schemas import TAGGED_COLUMNS
from reviewlens.sources.scratch import materialize
from reviewlens.vocabulary import NO_CATEGORY, NO_TYPE

COUNT_COLUMNS = (
    "total_comments",
    "human_comments",
    "bot_comments",
    "comments_with_keywords",
)
LIST_COLUMNS = (
    "authors",
    "user_types",
    "files",
    "matched_keywords",
    "categories",
    "type_refactoring",
    "comment_previews",
)
PR_COLUMNS = (
    "pr_id",
    "agent",
    "repo_full_name",
    "pr_number",
    "html_url",
    "total_comments",
    "human_comments",
    "bot_comments",
    "pct_human_comments",
    "pct_bot_comments",
    "comments_with_keywords",
    "has_keyword_match",
    "unique_authors",
    "authors",
    "user_types",
    "unique_files",
    "files",
    "matched_keywords",
    "categories",
    "type_refactoring",
    "comment_previews",
)


def enrich_comments(tagged_df: DataFrame, host: str | None = None) -> DataFrame:
    """Add the repository, PR number, author flags and keyword classes to tagged comments."""
    return (
        tagged_df.fillna("", list(TAGGED_COLUMNS))
        .withColumn("_labels", split_labels("matched_keywords"))
        .withColumns(
            {
                **_pr_url_columns(host),
                "is_human_comment": is_human_type("user_type_inline"),
                "is_bot_comment": is_bot_type("user_type_inline"),
                "primary_keyword": primary_label("_labels"),
                "refactoring_category": join_classes(
                    label_categories("_labels"), NO_CATEGORY
                ),
                "refactoring_type": join_classes(label_types("_labels"), NO_TYPE),
            }
        )
        .drop("_labels")
    )


def by_pr(comments: DataFrame, host: str | None = None) -> DataFrame:
    """Aggregate enriched comments into one human-readable row per PR.

    Text columns list the PR's distinct values, one per line, ordered by ``agent`` and then
    ``id_inline``. Values are first deduplicated across the cluster, so the task that builds a
    PR's row only holds that row's own content. Use ``build_pr_lines`` if even that is too large
    for a single row.
    """
    sum_exprs = (
        f"sum({name}) FILTER (WHERE field = 'categories') AS {name}"
        for name in COUNT_COLUMNS
    )
    line_expr = (
        "if(value = '', NULL, struct(place.agent, place.id_inline, field, value))"
    )
    detail_exprs = (
        "min(place) FILTER (WHERE field = 'categories') AS place",
        f"sort_array(collect_list({line_expr})) AS lines",
    )
    prs_df = (
        _aggregate_list_values(comments)
        .groupBy("pr_id")
        .agg(*map(F.expr, (*sum_exprs, *detail_exprs)))
    )
    distinct_value_cols = {
        name: F.expr(
            f"array_distinct(filter(lines, line -> line.field = '{name}').value)"
        )
        for name in LIST_COLUMNS
    }
    first_comment_cols = {name: F.col("place")[name] for name in ("agent", "html_url")}
    display_cols = {
        **_pr_url_columns(host),
        **_author_percentage_columns(),
        "has_keyword_match": F.col("comments_with_keywords") > 0,
        "unique_authors": F.size("authors").cast("long"),
        "unique_files": F.size("files").cast("long"),
        **{name: F.array_join(name, "\n") for name in LIST_COLUMNS},
    }
    return (
        prs_df.withColumns(distinct_value_cols | first_comment_cols)
        .withColumns(display_cols)
        .select(*PR_COLUMNS)
    )


def build_pr_lines(comments: DataFrame) -> DataFrame:
    """Return the ``by_pr`` text columns as one row per ``field`` and ``line``, for any PR size."""
    values = (
        _aggregate_list_values(comments)
        .where("value != ''")
        .groupBy("pr_id", "field", "value")
    )
    values = materialize(
        values.agg(F.min("place").alias("place"), F.lit(1).alias("one"))
    )
    hot_keys = HotKeys.find(values, ["pr_id", "field"])
    numbered_df = with_window_measures(
        values, hot_keys, ["place"], {"line": RunningSum("one")}
    )
    return numbered_df.select("pr_id", "field", "line", "value")


def aggregate_by_agent(comments: DataFrame) -> DataFrame:
    """Aggregate by agent, attributing each PR and its comments to the PR's minimum ``agent``."""
    prs_df = (
        comments.select("pr_id", "agent", *_comment_count_columns())
        .groupBy("pr_id")
        .agg(F.min("agent").alias("agent"), *_count_aggregations())
    )
    agents_df = prs_df.groupBy("agent").agg(
        F.count("*").alias("pr_count"),
        F.count_if(F.col("comments_with_keywords") > 0).alias("prs_with_keywords"),
        *_count_aggregations(),
    )
    avg_comments = round_half_even(F.col("total_comments") / F.col("pr_count"), 2)
    return agents_df.withColumns(
        {"avg_comments_per_pr": avg_comments, **_author_percentage_columns()}
    )


def aggregate_overall(agents_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``aggregate_by_agent`` into a single row of overall metrics."""
    sum_exprs = (
        total(name).alias(name)
        for name in ("pr_count", "prs_with_keywords", *COUNT_COLUMNS)
    )
    keyword_pct_cols = {
        "pct_prs_with_keywords": rounded_percent("prs_with_keywords", "pr_count")
    }
    return agents_df.agg(*sum_exprs).withColumns(
        _author_percentage_columns() | keyword_pct_cols
    )


def aggregate_by_category(comments: DataFrame, *dimensions: str) -> DataFrame:
    """Count comments per ``refactoring_category``, once for each category a comment belongs to."""
    category = F.explode(label_categories(split_labels("matched_keywords")))
    return (
        comments.groupBy("matched_keywords", *dimensions)
        .count()
        .select(category.alias("refactoring_category"), *dimensions, "count")
        .groupBy("refactoring_category", *dimensions)
        .agg(F.sum("count").alias("n_comments"))
    )


def explode_labels(comments: DataFrame) -> DataFrame:
    """Explode ``matched_keywords`` into one row per ``label``, keeping duplicates."""
    return comments.select(F.explode(split_labels("matched_keywords")).alias("label"))


def _aggregate_list_values(comments: DataFrame) -> DataFrame:
    """Return each PR's distinct list values with their counts and first occurrence (``place``).

    Categories and types are derived from ``matched_keywords``, so they are shuffled in that
    field's row, along with the URL, and appear once per distinct ``matched_keywords`` value.
    """
    value_cols = {
        "authors": strip("user_inline"),
        "user_types": strip("user_type_inline"),
        "files": strip("path"),
        "matched_keywords": strip("matched_keywords"),
        "comment_previews": comment_preview("user_inline", "path", "body_inline"),
    }
    passthrough_cols = ("refactoring_category", "refactoring_type", "html_url")
    base_cols = ["pr_id", "agent", "id_inline", *passthrough_cols]
    values_df = comments.select(
        *base_cols,
        *_comment_count_columns(),
        F.array(*value_cols.values()).alias("values"),
    )
    values_df = values_df.selectExpr("*", "posexplode(values) AS (at, value)")
    is_keywords = f"at = {list(value_cols).index('matched_keywords')}"
    values_df = values_df.withColumns(
        {name: F.expr(f"if({is_keywords}, {name}, NULL)") for name in passthrough_cols}
    )
    aggregated_df = values_df.groupBy(
        "pr_id", "at", "value", *passthrough_cols[:2]
    ).agg(
        F.expr("min(struct(agent, id_inline, html_url)) AS place"),
        *_count_aggregations(),
    )
    class_entries = (
        "'categories', refactoring_category, 'type_refactoring', refactoring_type"
    )
    value_entry = f"array{tuple(value_cols)}[at], value"
    explode_expr = f"explode(if({is_keywords}, map({value_entry}, {class_entries}), map({value_entry}))) AS (field, value)"
    return aggregated_df.selectExpr("pr_id", "place", *COUNT_COLUMNS, explode_expr)


def _pr_url_columns(host: str | None) -> dict[str, Column]:
    return {
        "repo_full_name": repository_name("html_url", host),
        "pr_number": pull_request_number("html_url"),
    }


def _author_percentage_columns() -> dict[str, Column]:
    return {
        "pct_human_comments": rounded_percent("human_comments", "total_comments"),
        "pct_bot_comments": rounded_percent("bot_comments", "total_comments"),
    }


def _comment_count_columns() -> list[Column]:
    """Return a per-comment 0/1 indicator for each of ``COUNT_COLUMNS``."""
    flags = (
        F.lit(True),
        F.col("is_human_comment"),
        F.col("is_bot_comment"),
        strip("matched_keywords") != "",
    )
    return [flag.cast("long").alias(name) for name, flag in zip(COUNT_COLUMNS, flags)]


def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]
