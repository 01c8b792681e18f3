"""Fill missing timestamps in pull request timelines from neighbouring events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numbers import percent, total
from reviewlens.functions.times import parse_timestamp
from reviewlens.operators.running import (
    FirstNonNull,
    NearestNonNull,
    with_window_measures,
)
from reviewlens.operators.skew import HotKeys

EVENT_COLUMNS = ("seq", "pr_id", "event", "commit_id")
IS_COMMIT = "event = 'committed'"

# Maps each timestamp fill rule to its output column in ``with_event_times``.
FILL_RULES = {"forward": "filled_at", "backward": "backfilled_at"}


def with_event_times(
    timeline_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return every event with three timestamp columns; Spark prunes any that are unused.

    ``parsed_at`` is the event's own timestamp, if parseable. ``filled_at`` forward-fills it within
    the PR in ``seq`` order, then backfills any leading nulls. ``backfilled_at`` only backfills.
    Both filled columns are null for events without a PR.
    """
    hot_keys = HotKeys.find(timeline_df, ["pr_id"]) if hot_keys is None else hot_keys
    events_df = timeline_df.select(
        *EVENT_COLUMNS, parse_timestamp("created_at").alias("parsed_at")
    )
    fill_measures = {
        "earlier": NearestNonNull("parsed_at"),
        "first": FirstNonNull("parsed_at"),
        "later": NearestNonNull("parsed_at", reverse=True),
    }
    # If an event has no preceding timestamp, the next one is the PR's first non-null timestamp.
    return with_window_measures(events_df, hot_keys, ["seq"], fill_measures).selectExpr(
        *events_df.columns,
        "if(pr_id IS NULL, NULL, coalesce(earlier, first)) AS filled_at",
        "if(pr_id IS NULL, NULL, later) AS backfilled_at",
    )


def commit_coverage(timeline_df: DataFrame) -> DataFrame:
    """Count the commit events that have a timestamp before and after filling.

    A single timestamp is enough to fill every event in a PR, so no sort is needed.
    """
    events_df = timeline_df.select(
        "pr_id",
        F.expr(IS_COMMIT).alias("commit"),
        parse_timestamp("created_at").isNotNull().alias("dated"),
    )
    prs_df = events_df.groupBy("pr_id").agg(
        F.count_if("commit").alias("commits"),
        F.count_if(F.col("commit") & F.col("dated")).alias("dated_commits"),
        F.bool_or("dated").alias("dated"),
    )
    return prs_df.agg(
        total("commits").alias("n_commits"),
        total("dated_commits").alias("n_dated"),
        total("commits", F.col("dated") & F.isnotnull("pr_id")).alias("n_filled"),
    ).withColumn("pct_filled", percent("n_filled", "n_commits"))
