"""Group review threads, renamed files and stacked pull requests to avoid double counting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.times import parse_timestamp
from reviewlens.operators.detections import with_document
from reviewlens.operators.graph import connected_components, find_roots
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.skew import skew_join
from reviewlens.operators.timeline import IS_COMMIT
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.scratch import materialize
from reviewlens.sources.tables import read_table


def review_thread_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate comments to one row per review thread, so a long thread counts as one suggestion.

    A reply's parent must exist and have a smaller ID, which rules out cycles.
    """
    tagged = Study(spark, data_dir, scope).comments
    comments = materialize(
        tagged.selectExpr(
            "comment_id AS node",
            "in_reply_to_id AS parent",
            "user_login",
            "is_refactoring",
        ).distinct()
    )
    replies = comments.where("parent < node").join(
        comments.selectExpr("node AS parent"), "parent", "left_semi"
    )
    return (
        comments.join(find_roots(replies), "node", "left")
        .groupBy(F.coalesce("root", "node").alias("root_id"))
        .agg(
            F.count("*").alias("n_comments"),
            F.coalesce(F.max("depth"), F.lit(0)).alias("max_depth"),
            F.count_distinct("user_login").alias("n_participants"),
            F.count_if("is_refactoring").alias("n_flagged"),
            F.bool_or(F.col("is_refactoring") & F.isnull("root")).alias("root_flagged"),
        )
    )


def renamed_file_lineage(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Map each renamed path to its lineage and count refactoring comments across that lineage."""
    study = Study(spark, data_dir, scope)
    rename_edges = (
        study.table("pr_commit_details")
        .where("path != previous_path")
        .join(study.prs.dropna(subset="repo_id"), "pr_id")
        .selectExpr(
            "struct(repo_id, path) AS a", "struct(repo_id, previous_path AS path) AS b"
        )
    )
    paths = (
        connected_components(rename_edges)
        .selectExpr("inline(array(node, component))", "component.path AS lineage_path")
        .distinct()
    )
    comments = study.flagged_comments.select(
        "comment_id", REVIEW_KEY, "path"
    ).distinct()
    comment_counts = study.on(study.prs, comments).groupBy("repo_id", "path").count()
    paths_with_counts = materialize(
        paths.join(comment_counts, ["repo_id", "path"], "left")
    )
    lineage_keys = ["repo_id", "lineage_path"]
    lineage_totals = paths_with_counts.groupBy(*lineage_keys).agg(
        F.count("*").alias("n_paths"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_flagged"),
    )
    return skew_join(paths_with_counts, lineage_totals, lineage_keys, "inner").select(
        "repo_id", "path", "lineage_path", "n_paths", "n_flagged"
    )


def shared_commit_pr_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group PRs that share commits, to avoid double counting their refactorings.

    Edges connect each PR only to the lowest-ID PR containing a commit, rather than to all of them.
    """
    pr_commits = (
        read_table(spark, data_dir, "pr_commits").select("sha", "pr_id").distinct()
    )
    commit_owners = pr_commits.groupBy("sha").agg(
        F.min("pr_id").alias("owner"), (F.count("*") > 1).alias("is_shared")
    )
    pr_edges = materialize(
        skew_join(pr_commits, commit_owners, ["sha"], "inner")
        .groupBy("pr_id", "owner")
        .agg(F.count("*").alias("n_commits"), F.count_if("is_shared").alias("n_shared"))
    )
    components = connected_components(pr_edges.selectExpr("pr_id AS a", "owner AS b"))
    n_owned_commits = F.when(F.col("owner") == F.col("pr_id"), F.col("n_commits"))
    prs = materialize(
        pr_edges.groupBy("pr_id")
        .agg(
            F.sum(n_owned_commits).alias("n_owned"),
            F.sum("n_shared").alias("n_shared_commits"),
        )
        .join(components.withColumnRenamed("node", "pr_id"), "pr_id", "left")
        .withColumn("group_id", F.coalesce("component", "pr_id"))
    )
    group_totals = prs.groupBy("group_id").agg(
        F.count("*").alias("n_prs"), F.sum("n_owned").alias("n_group_commits")
    )
    return skew_join(prs, group_totals, ["group_id"], "inner").select(
        "pr_id", "group_id", "n_prs", "n_group_commits", "n_shared_commits"
    )


def commit_source_reconciliation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Flag which sources contain each PR commit, to identify commits missing from the study.

    ``dating`` is the source of a timeline commit's timestamp: ``own`` (its own event),
    ``borrowed`` (imputed from another event in the PR) or ``none``.
    """
    study = Study(spark, data_dir, scope)
    events = study.table("pr_timeline").withColumn(
        "is_dated", parse_timestamp("created_at").isNotNull()
    )
    sources = {
        "in_commits": study.table("pr_commits").selectExpr(
            "pr_id", "sha", "false AS is_dated"
        ),
        "in_timeline": events.where(IS_COMMIT).select("pr_id", "commit_id", "is_dated"),
        "in_details": study.table("pr_commit_details").selectExpr(
            "pr_id", "sha", "false"
        ),
        "in_detector": with_document(study.runs).selectExpr(
            "pr_id", "explode(document.commits.sha1)", "false"
        ),
    }
    tagged_sources = (
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    source_flags = (F.bool_or(F.col("source") == name).alias(name) for name in sources)
    commits = (
        reduce(DataFrame.union, tagged_sources)
        .where("pr_id IS NOT NULL AND sha != ''")
        .groupBy("pr_id", "sha")
        .agg(*source_flags, F.bool_or("is_dated").alias("is_dated"))
    )
    prs_with_timestamps = (
        events.where("is_dated").selectExpr("pr_id", "true AS can_borrow").distinct()
    )
    timestamp_source_expr = (
        "CASE WHEN is_dated THEN 'own' WHEN can_borrow THEN 'borrowed' ELSE 'none' END"
    )
    return skew_join(commits, prs_with_timestamps, ["pr_id"], "left").selectExpr(
        "pr_id",
        "sha",
        *sources,
        f"if(in_timeline, {timestamp_source_expr}, NULL) AS dating",
    )
