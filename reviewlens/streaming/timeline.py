"""Streaming jobs for PR timeline events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.times import parse_timestamp
from reviewlens.operators.followups import FollowUps, filter_timestamped_comments
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.skew import KeyFilter
from reviewlens.operators.tagging import filter_flagged
from reviewlens.operators.timeline import IS_COMMIT
from reviewlens.plans.study import Study
from reviewlens.sources.scratch import materialize
from reviewlens.sources.stored import AppendTable, KeyedTable
from reviewlens.streaming.job import StreamJob, make_stateful_batch_writer


class TimelineState(StreamJob):
    """Maintains each PR's state and commit count, tolerating out-of-order events.

    The state store holds one small entry per PR and one per commit, never an unbounded list.
    """

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/pr_states",
            "pr_id long, n_events long, n_commits long, last_seq long, last_event string, "
            "last_known_at timestamp, state string",
            ["pr_id"],
        )

    def start(self, timeline: DataFrame) -> StreamingQuery:
        """Start the query on a stream of ``pr_timeline`` rows."""
        timeline = timeline.dropna(subset="pr_id")
        events = timeline.select(
            "pr_id", "seq", "event", parse_timestamp("created_at").alias("at")
        )
        distinct_commits = (
            timeline.where(IS_COMMIT).select("pr_id", "commit_id").dropDuplicates()
        )
        state = (
            F.when(F.bool_or(F.col("event") == "merged"), "merged")
            .when(F.bool_or(F.col("event") == "closed"), "closed")
            .otherwise("open")
        )
        pr_states = (
            events.unionByName(distinct_commits, allowMissingColumns=True)
            .groupBy("pr_id")
            .agg(
                F.count("seq").alias("n_events"),
                F.count("commit_id").alias("n_commits"),
                F.max("seq").alias("last_seq"),
                F.max_by("event", "seq").alias("last_event"),
                F.max_by("at", F.when(F.isnotnull("at"), F.col("seq"))).alias(
                    "last_known_at"
                ),
                state.alias("state"),
            )
        )
        writer = pr_states.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(make_stateful_batch_writer(self._table.upsert))
        )

    def result(self) -> DataFrame:
        return self._table.read()


class FollowUpCounts(StreamJob):
    """Maintains the follow-up commit count per suggestion as comments and events arrive.

    A late event can change the imputed timestamp of any undated commit in its PR. Suggestions and
    events are therefore persisted, and each batch recomputes counts for the affected PRs only.
    """

    @property
    def _suggestions(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/suggestions",
            "comment_id long, pr_id long, submitted_at timestamp",
            sorted_by="pr_id",
        )

    @property
    def _events(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/events",
            "pr_id long, seq long, event string, commit_id string, created_at string",
            sorted_by="pr_id",
        )

    @property
    def _counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/followup_counts",
            "comment_id long, pr_id long, n_followups long",
            ["comment_id"],
        )

    def start(
        self, comments: DataFrame, timeline: DataFrame, study: Study
    ) -> StreamingQuery:
        """Start the query on streams of comments and timeline events.

        The static tables are read from the study once; restart the query to pick up new rows.
        """
        reviews = materialize(
            filter_timestamped_comments(study.reviews_of(study.supported_prs)).select(
                REVIEW_KEY, "pr_id", "submitted_at"
            )
        )
        reviewed_prs = KeyFilter(reviews.select("pr_id"))
        candidates = filter_flagged(
            comments.dropna(subset="path"), study.scope.labels
        ).select(F.col("id").alias("comment_id"), REVIEW_KEY)
        events = timeline.where(f"{IS_COMMIT} OR created_at IS NOT NULL").select(
            "pr_id", "seq", "event", "commit_id", "created_at"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            suggestions = (
                batch_df.select(candidates.columns).distinct().join(reviews, REVIEW_KEY)
            )
            self._suggestions.append(suggestions.drop(REVIEW_KEY), batch_id)
            self._events.append(
                reviewed_prs.restrict(batch_df.select(events.columns)), batch_id
            )
            self._recount(batch_id, study.scope.fill_rule)

        combined = candidates.unionByName(events, allowMissingColumns=True)
        return self._start(combined.writeStream.foreachBatch(process_batch))

    def result(self) -> DataFrame:
        return self._counts.read()

    def _recount(self, batch_id: int, fill_rule: str) -> None:
        suggestion_pr_ids = self._suggestions.rows_of_write(batch_id).select("pr_id")
        event_pr_ids = self._events.rows_of_write(batch_id).select("pr_id")
        affected_prs = KeyFilter(suggestion_pr_ids.union(event_pr_ids))
        suggestions = self._suggestions.read(affected_prs.seek).distinct()
        counts = FollowUps(
            suggestions, self._events.read(affected_prs.seek), fill_rule
        ).counts()
        self._counts.upsert(
            counts.select("comment_id", "pr_id", "n_followups"), batch_id
        )
