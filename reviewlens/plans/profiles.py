"""Data profiling and referential integrity checks to run before joining the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.profiling import (
    audit_foreign_key,
    column_widths,
    preview_rows,
    profile_tables,
)
from reviewlens.operators.ranking import most_frequent, with_position
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.schemas import TABLES
from reviewlens.sources.tables import read_raw_table, read_table

# Child table -> (foreign key column, parent table).
FOREIGN_KEYS = {
    "pr_review_comments": (REVIEW_KEY, "pr_reviews"),
    "pr_reviews": ("pr_id", "pull_request"),
    "pull_request": ("repo_id", "repository"),
    "pr_timeline": ("pr_id", "pull_request"),
    "pr_commits": ("pr_id", "pull_request"),
    "pr_commit_details": ("pr_id", "pull_request"),
}
SOURCE_TABLES = (*FOREIGN_KEYS, "repository")


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, columns and candidate join keys of the seven source tables."""
    return profile_tables(
        {name: read_raw_table(spark, data_dir, name) for name in SOURCE_TABLES}
    )


def source_table_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Preview the first ``n`` rows of each source table as JSON, ordered by the table's key."""
    previews = (
        preview_rows(
            read_table(spark, data_dir, name), TABLES[name].identity, n
        ).select(F.lit(name).alias("table_name"), "*")
        for name in SOURCE_TABLES
    )
    return reduce(DataFrame.union, previews)


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spreadsheet display width of each column of the tagged comments."""
    return column_widths(read_raw_table(spark, data_dir, "tagged_comments"))


def key_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every foreign key for rows that a join would silently drop or duplicate."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    audits = (
        audit_foreign_key(
            tables[child], key, tables[parent], TABLES[child].identity
        ).select(F.lit(child).alias("child_table"), "*")
        for child, (key, parent) in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, audits)


def agent_census(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count PRs per agent name and flag the agents that are in the study's scope."""
    is_known = F.col("is_known")
    # Give each unknown agent its own window partition, so high cardinality does not cause skew.
    partition_key = F.when(~is_known, F.col("agent"))
    rank_window = Window.partitionBy(partition_key).orderBy(F.desc("n_prs"), "agent")
    agents = (
        read_table(spark, data_dir, "pull_request")
        .dropna(subset="agent")
        .groupBy("agent")
        .agg(
            F.count("*").alias("n_prs"),
            F.col("agent").isin(list(scope.agents)).alias("is_known"),
        )
    )
    return with_position(agents, ["agent"]).select(
        *agents.columns,
        F.col("position").cast("int").alias("name_position"),
        F.when(is_known, F.row_number().over(rank_window)).alias("volume_position"),
    )


def top_languages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent repository languages."""
    return most_frequent(
        read_table(spark, data_dir, "repository"), "language", n, "n_repos"
    )


def top_author_types(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE, n: int = 20
) -> DataFrame:
    """Return the ``n`` most frequent raw author types among comments on agent PRs."""
    study = Study(spark, data_dir, scope)
    comments = study.on(study.agent_prs, study.untagged_comments)
    return most_frequent(comments, "user_type", n, "n_comments")
