"""Build and export the joined base tables used by downstream analyses."""

import hashlib
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import linking
from reviewlens.operators.profiling import (
    compute_cell_lengths,
    profile_tables,
    add_widths_table,
)
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.session import run_concurrently
from reviewlens.sources import files
from reviewlens.sources.bundles import (
    Bundle,
    publish_bundle,
    read_published,
    sanitize_for_spreadsheet,
)
from reviewlens.sources.scratch import new_scratch_path
from reviewlens.sources.tables import read_cached, read_table
from reviewlens.sources.versions import VersionedFolder

SOURCES = ("pull_request", "pr_review_comments", "pr_reviews", "repository")

# Base table names and their exported sheet names.
AGENT_PRS = "df_agentic"
AGENT_COMMENTS = "df_comments_agentic"
SUPPORTED_PRS = "df_prs_java_python"
SHEET_NAMES = {
    AGENT_PRS: "PRs_Agentiques",
    AGENT_COMMENTS: "Comments_Reviews_PRs",
    SUPPORTED_PRS: "PRs_Java_Python",
}

# A transformation applied to each table before joining. It must not modify the join keys.
Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def agent_prs(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the pull requests opened by the coding agents in scope."""
    return linking.filter_by_agent(
        read_table(spark, data_dir, "pull_request"), scope.agents
    )


def agent_comments(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    prepare: Transform = _identity,
) -> DataFrame:
    """Return the comments on agent PRs, joined with all review and PR columns."""
    tables = (
        read_table(spark, data_dir, "pr_review_comments"),
        read_table(spark, data_dir, "pr_reviews"),
        agent_prs(spark, data_dir, scope),
    )
    return linking.join_comments(*map(prepare, tables))


def java_python_prs(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    prepare: Transform = _identity,
) -> DataFrame:
    """Return the agent PRs in repositories whose language the detector supports."""
    repositories = linking.filter_by_language(
        read_table(spark, data_dir, "repository"), scope.languages
    )
    tables = agent_prs(spark, data_dir, scope), repositories
    return linking.join_repositories(*map(prepare, tables))


def all_comments_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join comments to reviews and PRs, keeping unmatched comments and PRs by any author."""
    table_names = ("pr_review_comments", "pr_reviews", "pull_request")
    joined = linking.left_join_comments(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return joined.select(
        "id_review_comment",
        "pull_request_review_id",
        "user_type",
        "path",
        "body_review_comment",
        "id_review",
        "pr_id",
        "submitted_at",
        "body_review",
        "id",
        "number",
        "repo_id",
        "agent",
        "merged",
        "html_url",
    )


def spreadsheet_safe_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: export the comments on agent PRs as spreadsheet-safe CSV and read it back."""
    output_dir = output_dir or new_scratch_path(spark, "spreadsheet")
    comments = agent_comments(spark, data_dir, scope).selectExpr(
        "id_comment AS comment_id",
        "path",
        "body_comment",
        "body_review",
        "pr_id",
        "agent",
        "merged",
        "title",
        "body AS body_pr",
    )
    bundle = publish_bundle(
        {"comments": sanitize_for_spreadsheet(comments)},
        f"{output_dir}/comment_sheet",
        "csv",
    )
    return bundle.read("comments")


def base_tables_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: join the four sources and publish the three base tables as Parquet and CSV sheets.

    Sources are read through the ``cache`` directory, and their data profile is also published.
    Returns row, PR and repository counts per table and agent, computed from the written output.
    """
    output_dir = output_dir or new_scratch_path(spark, "base-tables")
    bundle = _publish_base_tables(spark, data_dir, output_dir, scope)
    sheets = {
        sheet: sanitize_for_spreadsheet(bundle.read(name))
        for name, sheet in SHEET_NAMES.items()
    }
    publish_bundle(add_widths_table(sheets), f"{output_dir}/base_sheets", "csv")

    pr_keys = {AGENT_PRS: "id", AGENT_COMMENTS: "pr_id", SUPPORTED_PRS: "id_pr"}
    published_tables = (
        bundle.read(name).select(
            F.lit(name).alias("output_name"), "agent", "repo_id", key
        )
        for name, key in pr_keys.items()
    )
    return (
        reduce(DataFrame.union, published_tables)
        .groupBy("output_name", "agent")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_prs"),
            F.count_distinct("repo_id").alias("n_repos"),
        )
    )


def timeline_cached_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Job: load the timeline twice through the on-disk cache and summarize each load by event."""
    cache_dir = f"{output_dir or new_scratch_path(spark, 'timeline')}/cache/pr_timeline"
    read_source = partial(read_table, spark, data_dir, "pr_timeline")

    def load_timeline(load_number: int) -> DataFrame:
        df, origin = read_cached(spark, cache_dir, read_source)
        return df.withColumns(
            {"load_number": F.lit(load_number), "origin": F.lit(origin)}
        )

    return (
        load_timeline(1)
        .union(load_timeline(2))
        .groupBy("load_number", "origin", "event")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("pr_id").alias("n_prs"),
            F.count("created_at").alias("n_time_texts"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )


def base_sheets(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    as_lengths: bool = False,
) -> dict[str, DataFrame]:
    """Return the three base tables, sanitized for export and keyed by sheet name.

    With ``as_lengths``, ``compute_cell_lengths`` is applied to each table before joining, so
    column widths can be computed without shuffling the text.
    """

    def prepare(rows: DataFrame) -> DataFrame:
        sanitized = sanitize_for_spreadsheet(rows)
        return (
            compute_cell_lengths(sanitized, linking.JOIN_KEYS)
            if as_lengths
            else sanitized
        )

    return {
        SHEET_NAMES[AGENT_PRS]: prepare(agent_prs(spark, data_dir, scope)),
        SHEET_NAMES[AGENT_COMMENTS]: agent_comments(spark, data_dir, scope, prepare),
        SHEET_NAMES[SUPPORTED_PRS]: java_python_prs(spark, data_dir, scope, prepare),
    }


def load_or_build_base_tables(
    spark: SparkSession, data_dir: str, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> dict[str, DataFrame]:
    """Load the base tables from ``output_dir``, building them if missing or the scope differs."""
    tables_dir = f"{output_dir}/base_tables"
    current_version = VersionedFolder(spark, tables_dir).current()
    if current_version and files.exists(
        spark, _scope_marker_path(current_version, scope)
    ):
        return {name: read_published(spark, tables_dir, name) for name in SHEET_NAMES}
    bundle = _publish_base_tables(spark, data_dir, output_dir, scope)
    return {name: bundle.read(name) for name in SHEET_NAMES}


def _publish_base_tables(
    spark: SparkSession, data_dir: str, output_dir: str, scope: Scope
) -> Bundle:
    cache_dir = f"{output_dir}/cache"
    readers = {
        name: partial(read_table, spark, data_dir, name, cache_dir) for name in SOURCES
    }
    sources = run_concurrently(spark, readers)
    prs = linking.filter_by_agent(sources["pull_request"], scope.agents)
    repositories = linking.filter_by_language(sources["repository"], scope.languages)
    tables = {
        AGENT_PRS: prs,
        AGENT_COMMENTS: linking.join_comments(
            sources["pr_review_comments"], sources["pr_reviews"], prs
        ),
        SUPPORTED_PRS: linking.join_repositories(prs, repositories),
        "source_profile": profile_tables(sources),
    }
    bundle = publish_bundle(tables, f"{output_dir}/base_tables")
    files.create_marker(spark, _scope_marker_path(bundle.path, scope))
    bundle.log("source_profile")
    return bundle


def _scope_marker_path(version: str, scope: Scope) -> str:
    """Return the path of the marker file that records the scope of a base table version."""
    scope_key = repr([sorted(set(scope.agents)), sorted(set(scope.languages))])
    return f"{version}/_scope-{hashlib.sha256(scope_key.encode()).hexdigest()}"
