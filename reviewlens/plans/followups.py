"""Fill missing timeline timestamps and analyze the commits that follow refactoring comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.followups import FollowUps, filter_timestamped_comments
from reviewlens.operators.tagging import filter_flagged
from reviewlens.operators.timeline import (
    EVENT_COLUMNS,
    commit_coverage,
    with_event_times,
)
from reviewlens.plans.base_tables import (
    AGENT_COMMENTS,
    SUPPORTED_PRS,
    load_or_build_base_tables,
)
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.session import run_concurrently
from reviewlens.sources.bundles import Bundle, Tables, publish_bundle
from reviewlens.sources.scratch import new_scratch_path
from reviewlens.sources.tables import read_table

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def timeline_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing event timestamps within each PR, falling back to backward fill."""
    events = with_event_times(read_table(spark, data_dir, "pr_timeline"))
    return events.select(*EVENT_COLUMNS, "parsed_at", "filled_at")


def timeline_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing event timestamps within each PR, with no forward-fill fallback."""
    events = with_event_times(read_table(spark, data_dir, "pr_timeline"))
    return events.select(*EVENT_COLUMNS, F.col("backfilled_at").alias("filled_at"))


def commit_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commit events with a valid timestamp before and after filling."""
    return commit_coverage(read_table(spark, data_dir, "pr_timeline"))


def followup_pairs(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join each refactoring comment row on a supported PR to every later commit event in that PR."""
    study = Study(spark, data_dir, scope)
    comments = filter_timestamped_comments(
        study.on(study.supported_prs, study.flagged_comments)
    ).selectExpr("pr_id", "comment_id", "path AS comment_path", "submitted_at")
    return FollowUps(comments, study.table("pr_timeline"), scope.fill_rule).pairs()


def followups_per_comment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: list the follow-up commit SHAs for each suggestion that has any.

    Reads the base tables and cached timeline from ``output_dir``, building them if missing.
    Publishes the SHA lists along with summary statistics and commit timestamp coverage.
    """
    output_dir = output_dir or new_scratch_path(spark, "followups")
    loaders = {
        "base": lambda: load_or_build_base_tables(spark, data_dir, output_dir, scope),
        "timeline": lambda: read_table(
            spark, data_dir, "pr_timeline", f"{output_dir}/cache"
        ),
    }
    base_tables, timeline = run_concurrently(spark, loaders).values()
    comments = (
        filter_flagged(
            base_tables[AGENT_COMMENTS].dropna(subset="path"),
            scope.labels,
            "body_comment",
        )
        .selectExpr(
            "pr_id", "id_comment AS comment_id", "path AS comment_path", "submitted_at"
        )
        .distinct()
        .join(base_tables[SUPPORTED_PRS].selectExpr("id_pr AS pr_id"), "pr_id")
    )
    sha_lists = (
        FollowUps(filter_timestamped_comments(comments), timeline, scope.fill_rule)
        .sha_lists()
        .selectExpr(
            "pr_id",
            "comment_id",
            "comment_path",
            "array_join(followup_shas, ';') AS followup_shas",
            "bigint(size(followup_shas)) AS n_followups",
        )
    )

    def build_summaries(written_bundle: Bundle) -> Tables:
        agg_exprs = ("count(*) AS n_followed", "avg(n_followups) AS mean_followups")
        return {"summary": written_bundle.read("followups").selectExpr(*agg_exprs)}

    outputs = {
        "followups": sha_lists,
        "commit_time_coverage": commit_coverage(timeline),
    }
    bundle = publish_bundle(
        outputs, f"{output_dir}/followups", summaries=build_summaries
    )
    bundle.log("commit_time_coverage", "summary")
    return bundle.read("followups")


def followup_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the suggestions with follow-up commits and compute their mean follow-up count."""
    return (
        Study(spark, data_dir, scope)
        .followups()
        .counts()
        .agg(
            F.count("*").alias("n_suggestions"),
            F.count_if("is_followed").alias("n_followed"),
            F.avg(F.when(F.col("is_followed"), F.col("n_followups"))).alias(
                "mean_followups"
            ),
        )
    )


def first_followup_delay(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the delay between each suggestion and the next commit in its PR."""
    first_followups = Study(spark, data_dir, scope).followups("agent").first()
    return first_followups.select(
        "comment_id",
        "pr_id",
        "agent",
        "submitted_at",
        "commit_id",
        "committed_at",
        "delay_seconds",
    )


def approx_followup_delay_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 delay to the first follow-up commit per agent."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay_seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        first_followup_delay(spark, data_dir, scope)
        .dropna(subset="delay_seconds")
        .groupBy("agent")
        .agg(
            F.count("*").alias("n_delays"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def fill_rule_sensitivity(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare follow-ups per agent under forward and backward fill of missing commit timestamps."""
    counts = Study(spark, data_dir, scope).followups("agent").counts_by_fill_rule()
    has_forward_followup = F.col("n_forward") > 0
    has_backward_followup = F.col("n_backward") > 0
    # Two sets are equal if and only if neither is larger than their intersection.
    followups_differ = F.greatest("n_forward", "n_backward") > F.col("n_common")
    return counts.groupBy("agent").agg(
        F.count("*").alias("n_suggestions"),
        F.count_if(has_forward_followup).alias("n_followed_forward"),
        F.count_if(has_backward_followup).alias("n_followed_backward"),
        F.count_if(has_forward_followup & has_backward_followup).alias(
            "n_followed_both"
        ),
        F.count_if(followups_differ).alias("n_different"),
    )
