"""Analyze which pull requests, repositories and files receive refactoring comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.numbers import percent
from reviewlens.functions.times import parse_timestamp, seconds_between, utc_day
from reviewlens.operators.crosstabs import pivot_counts
from reviewlens.operators.followups import filter_timestamped_comments
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.ranking import exact_median, top_n_per_group
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.bundles import publish_bundle
from reviewlens.sources.scratch import materialize, new_scratch_path
from reviewlens.vocabulary import CATEGORIES

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def prs_with_suggestions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the study cohort: Java and Python agent PRs with at least one refactoring comment."""
    return Study(spark, data_dir, scope).cohort.selectExpr(
        "pr_id AS id_pr",
        "number",
        "agent",
        "merged",
        "repo_id AS id_repo",
        "language",
        "full_name",
    )


def language_agent_crosstab(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Cross-tabulate language by agent for all supported PRs and those with a refactoring comment."""
    study = Study(spark, data_dir, scope)
    cohorts = F.array(
        F.lit("java_python"), F.when(F.col("n_flagged") > 0, "with_suggestion")
    )
    cohort_prs = study.supported_prs.join(study.pr_tallies(), "pr_id", "left").select(
        F.explode(F.array_compact(cohorts)).alias("cohort"),
        "language",
        "agent",
        F.expr("1 AS n"),
    )
    return pivot_counts(cohort_prs, ["cohort", "language"], "agent", scope.agents, "n")


def repository_scorecard(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate agent PR and refactoring comment metrics per repository."""
    study = Study(spark, data_dir, scope)
    pr_stats = study.agent_prs.groupBy("repo_id").agg(
        F.count("*").alias("n_prs"),
        F.count_if("merged").alias("n_merged"),
        F.count_distinct("agent").alias("n_agents"),
    )
    # Negate the counts so the smallest struct is the most frequent category, with ties broken by name.
    category_sort_keys = (
        F.struct(
            (-F.count_if(F.col("category") == name)).alias("minus"),
            F.lit(name).alias("name"),
        )
        for name in CATEGORIES
    )
    comment_stats = (
        study.on(study.agent_prs, study.distinct_comments("user_login", "category"))
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if("is_refactoring").alias("n_flagged"),
            F.count_distinct("user_login").alias("n_reviewers"),
            F.least(*category_sort_keys)["name"].alias("leader"),
        )
    )
    return (
        study.repositories.join(pr_stats, "repo_id")
        .join(comment_stats, "repo_id", "left")
        .fillna(0, ["n_comments", "n_flagged", "n_reviewers"])
        .withColumn("pct_flagged", percent("n_flagged", "n_comments"))
        .withColumn("top_category", F.when(F.col("n_flagged") > 0, F.col("leader")))
        .drop("leader")
    )


def suggestion_file_hotspots(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    per_repository: int = 3,
) -> DataFrame:
    """Return each repository's top files by refactoring comment count, with churn from agent PRs."""
    study = Study(spark, data_dir, scope)
    comments = study.flagged_comments.where("path != ''").select(
        "comment_id", REVIEW_KEY, "path"
    )
    prs = study.agent_prs.dropna(subset="repo_id")
    file_stats = (
        study.on(prs, comments.distinct())
        .groupBy("repo_id", "path")
        .agg(F.count("*").alias("n_flagged"), F.count_distinct("pr_id").alias("n_prs"))
    )
    lines_changed = F.expr("bigint(coalesce(additions, 0)) + coalesce(deletions, 0)")
    churn = (
        study.table("pr_commit_details")
        .join(prs, "pr_id")
        .groupBy("repo_id", "path", "sha")
        .agg(F.max(lines_changed).alias("lines"))
        .groupBy("repo_id", "path")
        .agg(F.count("*").alias("n_commits"), F.sum("lines").alias("lines_changed"))
    )
    return (
        top_n_per_group(
            file_stats, ["repo_id"], [F.desc("n_flagged"), "path"], per_repository
        )
        .join(churn, ["repo_id", "path"], "left")
        .select(
            "repo_id",
            "path",
            "position",
            "n_flagged",
            "n_prs",
            "n_commits",
            "lines_changed",
        )
        .fillna(0, ["n_commits", "lines_changed"])
    )


def merge_rate_by_suggestion(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute merge rate and median time open for agent PRs with and without refactoring comments."""
    study = Study(spark, data_dir, scope)
    feedback_type = (
        F.when(F.col("n_flagged") > 0, "suggestion")
        .when(F.col("n_comments") > 0, "other_comments")
        .otherwise("no_comments")
    )
    seconds_open = seconds_between(
        parse_timestamp("opened_at"), parse_timestamp("closed_at")
    )
    prs = materialize(
        study.agent_prs.withColumn("seconds", seconds_open)
        .join(study.pr_tallies(), "pr_id", "left")
        .select("agent", feedback_type.alias("feedback"), "merged", "seconds")
    )
    group_keys = ["agent", "feedback"]
    has_valid_duration = F.col("seconds") >= 0
    counts = prs.groupBy(*group_keys).agg(
        F.count("*").alias("n_prs"),
        F.count_if("merged").alias("n_merged"),
        percent(F.count_if("merged"), F.count("*")).alias("pct_merged"),
        F.count_if(has_valid_duration).alias("n_timed"),
    )
    median_seconds = exact_median(
        prs.where(has_valid_duration), group_keys, "seconds", "median"
    )
    median_hours = median_seconds.select(
        *group_keys, (F.col("median") / 3600).alias("median_hours_open")
    )
    return counts.join(median_hours, group_keys, "left")


def approx_review_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: estimate distinct reviewer, file and PR counts for refactoring comments.

    Publishes HyperLogLog sketches per agent and month, then unions them for per-agent and overall
    totals. Other periods can be aggregated the same way without rescanning the comments.
    """
    output_dir = output_dir or new_scratch_path(spark, "reach")
    study = Study(spark, data_dir, scope)
    sketch_columns = {
        "reviewers": ["user_login"],
        "files": ["repo_id", "path"],
        "prs": ["pr_id"],
    }
    sketch_aggs = (
        F.hll_sketch_agg(
            F.when(
                F.expr(" AND ".join(f"{c} IS NOT NULL" for c in columns)),
                F.xxhash64(*columns),
            ),
            _HLL_LG_CONFIG_K,
        ).alias(name)
        for name, columns in sketch_columns.items()
    )
    month = F.substring(utc_day("submitted_at").cast("string"), 1, len("YYYY-MM"))
    monthly_sketches = (
        filter_timestamped_comments(study.on(study.agent_prs, study.flagged_comments))
        .groupBy("agent", month.alias("review_month"))
        .agg(F.count("*").alias("n_comments"), *sketch_aggs)
    )
    published_sketches = publish_bundle(
        {"sketches": monthly_sketches}, f"{output_dir}/review_reach"
    ).read("sketches")
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in sketch_columns
    )
    return (
        published_sketches.rollup("agent", "review_month")
        .agg(F.sum("n_comments").alias("n_comments"), *estimates)
        .fillna("all")
    )
