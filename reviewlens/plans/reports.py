"""The seven reports on tagged comments, and the CSV export that they are built from."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import join_labels
from reviewlens.functions.text import or_empty
from reviewlens.operators import reports, rollups
from reviewlens.operators.profiling import compute_sheet_widths, add_widths_table
from reviewlens.operators.ranking import with_position
from reviewlens.operators.skew import aggregate_colocated
from reviewlens.operators.tagging import with_labels
from reviewlens.plans.base_tables import base_sheets
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.session import run_concurrently
from reviewlens.sources.bundles import publish_bundle
from reviewlens.sources.csv import read_tagged_comments
from reviewlens.sources.scratch import (
    materialize,
    materialize_as_table,
    new_scratch_path,
)
from reviewlens.sources.tables import read_table
from reviewlens.sources.versions import VersionedFolder


def report_comments(
    spark: SparkSession, data_dir: str, host: str | None = None
) -> DataFrame:
    """Build the ``Commentaires`` report: comments with repo, author flags and keyword classes."""
    return rollups.enrich_comments(read_table(spark, data_dir, "tagged_comments"), host)


def report_prs(
    spark: SparkSession, data_dir: str, host: str | None = None
) -> DataFrame:
    """Build the ``PRs`` report: one human-readable row per pull request."""
    return rollups.by_pr(report_comments(spark, data_dir, host), host)


def report_pr_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``PRs`` report's lists as one row per line, for PRs too large to fit in a cell."""
    return rollups.build_pr_lines(report_comments(spark, data_dir))


def report_pr_types(
    spark: SparkSession, data_dir: str, host: str | None = None
) -> DataFrame:
    """Build the ``Types_PR`` report: each PR's suggested refactoring types, in report order."""
    prs = report_prs(spark, data_dir, host).select(*reports.PR_TYPE_COLUMNS)
    return with_position(prs, ["agent", "pr_id"])


def report_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``Agents`` report: PR counts, comment counts and human/bot shares per agent."""
    return reports.rank_agents(
        rollups.aggregate_by_agent(report_comments(spark, data_dir))
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``Resume`` report: totals, per-agent metrics and the ten most frequent keywords."""
    comments = report_comments(spark, data_dir)
    return reports.build_summary(
        comments, materialize(rollups.aggregate_by_agent(comments))
    )


def report_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``Analyse_P1`` report: the main indicators overall, per agent and per category."""
    comments = report_comments(spark, data_dir)
    return reports.build_indicators(
        comments, materialize(rollups.aggregate_by_agent(comments))
    )


def report_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``Categories`` report: a keyword category by agent crosstab, in long format."""
    counts = rollups.aggregate_by_category(report_comments(spark, data_dir), "agent")
    return reports.build_category_grid(materialize(counts))


def tagged_export_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: tag comments on agent PRs, publish them as the reports' input CSV and read it back."""
    output_dir = output_dir or new_scratch_path(spark, "tagged-export")
    study = Study(spark, data_dir, scope)
    comments = study.on(
        study.agent_prs, with_labels(study.untagged_comments, scope.labels)
    )
    fields = {
        "pr_id": F.col("pr_id"),
        "id_inline": F.col("comment_id"),
        "agent": F.col("agent"),
        "html_url": F.col("html_url"),
        "user_inline": F.col("user_login"),
        "user_type_inline": F.col("user_type"),
        "path": F.col("path"),
        "body_inline": F.col("body"),
        "matched_keywords": join_labels("labels"),
    }
    export_df = comments.select(
        *(or_empty(value.cast("string")).alias(name) for name, value in fields.items())
    )
    bundle = publish_bundle(
        {"comments": export_df}, f"{output_dir}/tagged_export", "csv"
    )
    return read_tagged_comments(spark, f"{bundle.path}/comments")


def comment_report_bundle(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    host: str | None = None,
) -> DataFrame:
    """Job: build the seven reports from a tagged comments CSV and publish them as one CSV bundle.

    ``csv_path`` is a file, a folder of files, or the ``tagged_export`` folder that the export job
    publishes. Returns each report's row count, computed from the written output.
    """
    output_dir = output_dir or new_scratch_path(spark, "reports")
    if version_path := VersionedFolder(spark, csv_path).current():
        csv_path = f"{version_path}/comments"
    tagged = materialize_as_table(read_tagged_comments(spark, csv_path))
    comments = rollups.enrich_comments(tagged, host)
    sheets = _build_report_sheets(
        comments, rollups.by_pr(comments, host).orderBy("agent", "pr_id")
    )
    bundle = publish_bundle(add_widths_table(sheets), f"{output_dir}/reports", "csv")
    row_counts = (
        bundle.read(name).agg(
            F.lit(name).alias("report"),
            F.lit(position).alias("position"),
            F.count("*").alias("n_rows"),
        )
        for position, name in enumerate(sheets, start=1)
    )
    return reduce(DataFrame.union, row_counts)


def export_sheet_widths(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    host: str | None = None,
) -> DataFrame:
    """Compute the display width of every column in the seven reports and the three base sheets.

    The jobs that export those sheets publish the same values alongside them, as ``column_widths``.
    """
    comments = report_comments(spark, data_dir, host)
    # Widths do not depend on row order, so skip the shuffle needed to sort the PR rollup.
    sheets = _build_report_sheets(
        comments,
        aggregate_colocated(comments, ["pr_id"], partial(rollups.by_pr, host=host)),
    )
    return compute_sheet_widths(
        sheets | base_sheets(spark, data_dir, scope, as_lengths=True)
    )


def _build_report_sheets(
    comments: DataFrame, pr_rollup: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven reports, keyed by name, from three shared rollups.

    The two PR reports preserve the row order of ``pr_rollup``; the others apply their own sort.
    """
    spark = comments.sparkSession
    rollup_builders = {
        "prs": lambda: materialize(pr_rollup),
        "agents": lambda: materialize(rollups.aggregate_by_agent(comments)),
        "categories": lambda: materialize(
            rollups.aggregate_by_category(comments, "agent")
        ),
    }
    prs, agents, categories = run_concurrently(spark, rollup_builders).values()
    sheet_builders = {
        "PRs": lambda: prs,
        "Commentaires": lambda: comments.orderBy("agent", "pr_id", "id_inline"),
        "Resume": lambda: _sort_by_position(reports.build_summary(comments, agents)),
        "Agents": lambda: _sort_by_position(reports.rank_agents(agents)),
        "Analyse_P1": lambda: _sort_by_position(
            reports.build_indicators(comments, agents)
        ),
        "Categories": lambda: reports.pivot_categories_by_agent(categories),
        "Types_PR": lambda: prs.select(*reports.PR_TYPE_COLUMNS),
    }
    return run_concurrently(spark, sheet_builders)


def _sort_by_position(df: DataFrame) -> DataFrame:
    return df.orderBy("position").drop("position")
