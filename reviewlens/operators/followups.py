"""Match review comments to subsequent commits on the same pull request."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.times import parse_timestamp, seconds_between
from reviewlens.operators.running import (
    WindowMeasures,
    NearestNonNull,
    RunningSum,
    with_window_measures,
)
from reviewlens.operators.skew import (
    HOT_KEY_ROWS,
    TILE_ROWS,
    HotKeys,
    KeyFilter,
    get_shuffle_partitions,
    skew_join,
    weighted_sample,
)
from reviewlens.operators.time_joins import (
    TimedRows,
    join_later_rows,
    with_time_buckets,
)
from reviewlens.operators.timeline import FILL_RULES, IS_COMMIT, with_event_times
from reviewlens.sources.scratch import materialize


def filter_timestamped_comments(comments: DataFrame) -> DataFrame:
    """Parse ``submitted_at`` as a timestamp and drop comments where it is missing or invalid."""
    parsed = comments.withColumn("submitted_at", parse_timestamp("submitted_at"))
    return parsed.dropna(subset="submitted_at")


class FollowUps:
    """Match comments to follow-ups: commits on the same PR made strictly after the review.

    ``comments`` must have ``comment_id``, ``pr_id`` and a ``submitted_at`` timestamp; other columns
    pass through. It is materialized on construction. Comments must be distinct for every method
    except ``pairs``. ``fill_rule`` selects the ``FILL_RULES`` entry used to fill missing commit
    timestamps.

    Counting or finding later commits uses a time-ordered union of both inputs, so the cost scales
    with their combined size. Only ``pairs`` and ``sha_lists``, which list every follow-up, cost more.
    """

    def __init__(
        self, comments: DataFrame, timeline: DataFrame, fill_rule: str = "forward"
    ):
        if fill_rule not in FILL_RULES:
            raise ValueError(f"The fill rule must be one of {list(FILL_RULES)}")
        self.comments = materialize(comments)
        comment_keys = self.comments.select("pr_id")
        event_keys = timeline.select("pr_id").dropna()
        n_comments, self._most_comments, has_hot_pr = _measure_skew(
            comment_keys, event_keys
        )
        self.commented_prs = KeyFilter(comment_keys, n_comments)
        self._hot = HotKeys(("pr_id",))
        if has_hot_pr:
            self._hot = HotKeys.find(
                self.commented_prs.thin(event_keys).union(comment_keys), ["pr_id"]
            )
        events = with_event_times(self.commented_prs.restrict(timeline), self._hot)
        self._commit_events = events.where(IS_COMMIT)
        self._dated_commits = self._commit_events.selectExpr(
            "pr_id", "seq", "commit_id", f"{FILL_RULES[fill_rule]} AS committed_at"
        ).dropna(subset="committed_at")

    @cached_property
    def commits(self) -> DataFrame:
        """Commit events on commented PRs with a non-null ``committed_at`` after filling."""
        return materialize(self._dated_commits)

    @cached_property
    def _distinct_commits(self) -> DataFrame:
        # The timestamp fill already partitioned the events by PR, so this groupBy needs no shuffle.
        grouped = self._dated_commits.groupBy("pr_id", "commit_id")
        return materialize(
            grouped.agg(F.max("committed_at").alias("_at"), F.min("seq").alias("_id"))
        )

    def commit_times(self) -> DataFrame:
        """Return the latest commit timestamp for each PR and ``sha``.

        A commit is a follow-up if and only if this timestamp is later than the comment's.
        """
        commits_with_sha = self._distinct_commits.dropna(subset="commit_id")
        return commits_with_sha.selectExpr(
            "pr_id", "commit_id AS sha", "_at AS committed_at"
        )

    def pairs(self) -> DataFrame:
        """Return one row per comment and later commit event."""
        joined = self._with_later_commits(TimedRows(self.comments, "submitted_at"))
        return joined.select(*self.comments.columns, "seq", "commit_id", "committed_at")

    def sha_lists(self) -> DataFrame:
        """Return comments that have a follow-up, with distinct ``followup_shas`` in timeline order.

        Comments on heavily commented PRs are split into time buckets. Each bucket collects only
        the commits after its earliest comment, which that comment's list needs anyway. The other
        lists are filtered from that array within the partition, so no list is shuffled.
        """
        keys = ["pr_id", "_strip"]
        bucket_size = max(1, TILE_ROWS.value_for(self.comments) // 4)
        first_comment_at = F.min("submitted_at").alias("asked_at")
        if self._most_comments > bucket_size:
            comments = with_time_buckets(
                TimedRows(self.comments, "submitted_at"), ["pr_id"], bucket_size
            )
            buckets = materialize(comments.groupBy(*keys).agg(first_comment_at))
            events = self._with_later_commits(TimedRows(buckets, "asked_at"))
            comments = comments.repartition(get_shuffle_partitions(comments), *keys)
        else:
            comments, keys = self.comments, ["pr_id"]
            events = skew_join(
                self.commits,
                comments.groupBy(*keys).agg(first_comment_at),
                keys,
                "inner",
            )
        commit_struct = F.when(
            F.isnotnull("commit_id"), F.struct("seq", "commit_id", "committed_at")
        )
        commit_logs = (
            events.where("committed_at > asked_at")
            .groupBy(*keys, "commit_id", "committed_at")
            .agg(F.min("seq").alias("seq"))
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(commit_struct)).alias("log"),
                F.max("committed_at").alias("ends_at"),
            )
        )
        later_commits = F.filter(
            "log", lambda commit: commit["committed_at"] > F.col("submitted_at")
        )
        shas = F.array_distinct(later_commits["commit_id"]).alias("followup_shas")
        matched_comments = comments.join(commit_logs, keys).where(
            "ends_at > submitted_at"
        )
        return matched_comments.select(*self.comments.columns, shas)

    def counts(self) -> DataFrame:
        """Return all comments with ``n_followups`` (distinct later commits) and ``is_followed``.

        A commit event without a SHA sets ``is_followed`` but is excluded from the count.
        """
        commits = self._distinct_commits
        events = commits.selectExpr(
            "pr_id", "_at", "_id", "int(commit_id IS NOT NULL) AS _named"
        )
        return (
            self._look_ahead(
                events, {"n_followups": RunningSum("_named", reverse=True)}
            )
            .withColumn("is_followed", F.isnotnull("n_followups"))
            .fillna({"n_followups": 0})
        )

    def first(self) -> DataFrame:
        """Return all comments with their earliest follow-up and ``delay_seconds`` (null if none)."""
        events = self.commits.dropna(subset="commit_id").selectExpr(
            "pr_id",
            "committed_at AS _at",
            "seq AS _id",
            "(commit_id, committed_at) AS _commit",
        )
        with_next_commit = self._look_ahead(
            events, {"next": NearestNonNull("_commit", reverse=True)}
        )
        return with_next_commit.select(*self.comments.columns, "next.*").withColumn(
            "delay_seconds", seconds_between("submitted_at", "committed_at")
        )

    def counts_by_fill_rule(self) -> DataFrame:
        """Return all comments with their follow-up count under each timestamp fill rule.

        ``n_forward`` uses the default fill, ``n_backward`` uses backward fill only, and
        ``n_common`` counts the commits that are follow-ups under both rules.
        """
        commits = materialize(
            self._commit_events.dropna(subset=["commit_id", "filled_at"])
            .groupBy("pr_id", "commit_id")
            .agg(
                F.min("seq").alias("_id"),
                F.max("filled_at").alias("forward"),
                F.max("backfilled_at").alias("backward"),
            )
            .drop("commit_id")
        )
        rules = ("forward", "backward", "common")
        common_timestamp = F.when(
            F.isnotnull("backward"), F.least("forward", "backward")
        )
        events = (
            commits.withColumn("common", common_timestamp)
            .withColumn(
                "_at", F.explode(F.array_distinct(F.array_compact(F.array(*rules))))
            )
            .selectExpr(
                "pr_id", "_at", "_id", *(f"int({r} = _at) AS _{r}" for r in rules)
            )
        )
        running_sums = {
            f"n_{rule}": RunningSum(f"_{rule}", reverse=True) for rule in rules
        }
        return self._look_ahead(events, running_sums).fillna(0, list(running_sums))

    def _with_later_commits(self, timed_rows: TimedRows) -> DataFrame:
        return join_later_rows(
            timed_rows, TimedRows(self.commits, "committed_at"), ["pr_id"]
        )

    def _look_ahead(self, events: DataFrame, measures: WindowMeasures) -> DataFrame:
        """Compute window measures for each comment over strictly later events on the same PR."""
        comment_events = self.comments.selectExpr(
            "*", "submitted_at AS _at", "true AS _is_comment", "comment_id AS _id"
        )
        combined = comment_events.unionByName(
            events.withColumn("_is_comment", F.lit(False)), allowMissingColumns=True
        )
        # Recompute hot keys: a PR with many timeline events may have few comments and commits.
        hot_keys = self._hot and HotKeys.find(combined, ["pr_id"])
        # On timestamp ties, events sort before comments, so the forward window excludes them.
        windowed = with_window_measures(
            combined, hot_keys, ["_at", "_is_comment", "_id"], measures
        )
        return windowed.where("_is_comment").select(*self.comments.columns, *measures)


def _measure_skew(
    comment_keys: DataFrame, event_keys: DataFrame
) -> tuple[int, int, bool]:
    """Return (total comments, max comments per PR, whether sampling found a hot PR) in one pass."""
    threshold = HOT_KEY_ROWS.value_for(event_keys)
    sampled_events = weighted_sample(event_keys, ["pr_id"], threshold).withColumn(
        "comment", F.lit(0)
    )
    pr_counts = (
        sampled_events.union(comment_keys.selectExpr("pr_id", "1D", "1"))
        .groupBy("pr_id")
        .agg(F.sum("comment").alias("comments"), F.sum("weight").alias("rows"))
    )
    total, max_comments, max_rows = pr_counts.agg(
        F.sum("comments"), F.max("comments"), F.max("rows")
    ).first()
    return total or 0, max_comments or 0, (max_rows or 0) > threshold
