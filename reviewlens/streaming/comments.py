"""Streaming jobs for review comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.authors import is_bot_type
from reviewlens.functions.labels import join_labels
from reviewlens.functions.times import parse_timestamp, utc_day
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.prevalence import compute_prevalence, count_comments
from reviewlens.operators.tagging import (
    classify_flagged,
    with_category,
    with_refactoring_flag,
    with_labels,
)
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.scratch import materialize
from reviewlens.sources.stored import AppendTable, KeyedTable
from reviewlens.streaming.incremental import PrCommentCounts
from reviewlens.streaming.job import StreamJob, make_stateful_batch_writer


class CommentTagging(StreamJob):
    """Tags and classifies comments, deduplicates them by ID and appends them to a table."""

    @property
    def _table(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/tagged_comments",
            f"comment_id long, {REVIEW_KEY} long, created_at timestamp, is_refactoring boolean, "
            "matched_keywords string, category string",
        )

    def start(
        self, comments: DataFrame, scope: Scope = DEFAULT_SCOPE
    ) -> StreamingQuery:
        """Start on a stream of ``pr_review_comments`` rows."""
        tagged = with_category(with_labels(comments, scope.labels)).select(
            F.col("id").alias("comment_id"),
            REVIEW_KEY,
            parse_timestamp("created_at").alias("created_at"),
            "is_refactoring",
            join_labels("labels").alias("matched_keywords"),
            "category",
        )
        deduplicated = tagged.dropDuplicates(["comment_id"])
        return self._start(
            deduplicated.writeStream.foreachBatch(
                make_stateful_batch_writer(self._table.append)
            )
        )

    def result(self) -> DataFrame:
        return self._table.read()


class DailyCategories(StreamJob):
    """Counts distinct refactoring comments per event date and category, including late arrivals."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/daily_categories",
            "comment_day date, category string, n_comments long, n_bot long",
            ["comment_day", "category"],
        )

    def start(
        self, comments: DataFrame, scope: Scope = DEFAULT_SCOPE
    ) -> StreamingQuery:
        """Start on a stream of ``pr_review_comments`` rows."""
        classified = classify_flagged(comments, scope.labels).select(
            "id",
            utc_day(parse_timestamp("created_at")).alias("comment_day"),
            "category",
            is_bot_type("user_type").alias("by_bot"),
        )
        daily_counts = (
            classified.dropna(subset="comment_day")
            .dropDuplicates(["id"])
            .groupBy("comment_day", "category")
            .agg(F.count("*").alias("n_comments"), F.count_if("by_bot").alias("n_bot"))
        )
        writer = daily_counts.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(make_stateful_batch_writer(self._table.upsert))
        )

    def result(self) -> DataFrame:
        return self._table.read()


class PrevalenceByAgent(StreamJob):
    """Maintains the percentage of refactoring comments per agent."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/prevalence_by_agent",
            "agent string, total_comments long, refactoring_comments long, percentage double",
            ["agent"],
        )

    def start(self, comments: DataFrame, study: Study) -> StreamingQuery:
        """Start on a stream of ``pr_review_comments`` rows.

        Reviews and PRs are read from the study once; restart the stream to take in new ones.
        """
        review_agents = materialize(
            study.reviews_of(study.agent_prs).select(REVIEW_KEY, "agent")
        )

        # Join inside foreachBatch so that hot review keys are pre-aggregated before the shuffle.
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            existing_counts = self._table.read().selectExpr(
                "agent",
                "total_comments AS n_comments",
                "refactoring_comments AS n_flagged",
            )
            batch_counts = (
                count_comments(batch_df, REVIEW_KEY)
                .join(review_agents, REVIEW_KEY)
                .select(existing_counts.columns)
            )
            self._table.upsert(
                compute_prevalence(existing_counts.union(batch_counts), "agent"),
                batch_id,
            )

        flags = with_refactoring_flag(comments, study.scope.labels).select(
            REVIEW_KEY, "is_refactoring"
        )
        return self._start(flags.writeStream.foreachBatch(upsert_batch))

    def result(self) -> DataFrame:
        return self._table.read()


class PrCounts(StreamJob):
    """Maintains comment counts per PR by merging each micro-batch into ``PrCommentCounts``."""

    def start(self, comments: DataFrame, study: Study) -> StreamingQuery:
        """Start on a stream of ``pr_review_comments`` rows; each batch reads the reviews anew."""
        counts = PrCommentCounts(self.spark, self.folder, study.scope)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts.merge(batch_id, batch_df, study.table("pr_reviews"))

        return self._start(comments.writeStream.foreachBatch(merge_batch))

    def result(self) -> DataFrame:
        return PrCommentCounts(self.spark, self.folder).result()
