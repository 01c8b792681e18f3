"""Incremental aggregation of comment counts per pull request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.keywords import matches_any
from reviewlens.functions.text import strip
from reviewlens.functions.times import parse_timestamp
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.skew import KeyFilter
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.scratch import materialize
from reviewlens.sources.stored import AppendTable, KeyedTable

_COUNT_COLUMNS = ("n_comments", "n_flagged", "n_authors", "n_files")


class PrCommentCounts:
    """Persisted counts of distinct comments, flagged comments, authors and files per PR.

    A ledger table records every comment, author and file already counted for each PR. Each batch
    is anti-joined against it, and only the new entries are appended and added to the counts, so
    overlapping and replayed batches are never double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE):
        self._labels = scope.labels
        self._ledger = AppendTable(
            spark,
            f"{folder}/ledger",
            "pr_id long, kind string, value string, is_flagged boolean, written_at timestamp",
            sorted_by="pr_id",
        )
        self._counts = KeyedTable(
            spark,
            f"{folder}/pr_counts",
            f"pr_id long, {' long, '.join(_COUNT_COLUMNS)} long, last_comment_at timestamp",
            ["pr_id"],
            sorted_by="pr_id",
        )

    def merge(self, batch_id: int, comments: DataFrame, reviews: DataFrame) -> None:
        """Merge a batch of comments idempotently. Batch IDs must be consecutive, starting at 0.

        After an interruption, replay the same batches: committed ones are skipped without being
        read, and a partially written one is completed.
        """
        expected_batch_id = self._counts.folder.next_number()
        if batch_id > expected_batch_id:
            raise ValueError(
                f"Delivery {expected_batch_id} must be merged before delivery {batch_id}"
            )
        if batch_id < expected_batch_id:
            return
        entries = materialize(self._entries(comments, reviews))
        pr_filter = KeyFilter(entries.select("pr_id"))
        existing = self._ledger.read(pr_filter.seek)
        self._ledger.append(
            entries.join(existing, ["pr_id", "kind", "value"], "left_anti"), batch_id
        )

        increments = self._ledger.rows_of_write(batch_id).selectExpr(
            "pr_id",
            "bigint(kind = 'comment') AS n_comments",
            "bigint(is_flagged) AS n_flagged",
            "bigint(kind = 'author') AS n_authors",
            "bigint(kind = 'file') AS n_files",
            "written_at AS last_comment_at",
        )
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        updated = (
            self._counts.read(pr_filter.seek)
            .unionByName(increments)
            .groupBy("pr_id")
            .agg(*sum_exprs, F.max("last_comment_at").alias("last_comment_at"))
        )
        self._counts.upsert(updated, batch_id)

    def result(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self._counts.read()

    def _entries(self, comments: DataFrame, reviews: DataFrame) -> DataFrame:
        enriched = comments.select(
            REVIEW_KEY,
            F.col("id").cast("string").alias("comment"),
            strip("user_login").alias("author"),
            strip("path").alias("file"),
            matches_any("body", self._labels).alias("is_flagged"),
            parse_timestamp("created_at").alias("written_at"),
        ).join(reviews.selectExpr(f"id AS {REVIEW_KEY}", "pr_id"), REVIEW_KEY)
        kinds = ["comment", "author", "file"]
        return (
            enriched.unpivot(
                ["pr_id", "is_flagged", "written_at"], kinds, "kind", "value"
            )
            .where("value != ''")
            .selectExpr(
                "pr_id",
                "kind",
                "value",
                "kind = 'comment' AND is_flagged AS is_flagged",
                "if(kind = 'comment', written_at, NULL) AS written_at",
            )
            .distinct()
        )
