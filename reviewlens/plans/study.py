"""Study population definitions shared by the queries."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import linking
from reviewlens.operators.detector import saved_documents
from reviewlens.operators.followups import FollowUps, filter_timestamped_comments
from reviewlens.operators.linking import REVIEW_KEY
from reviewlens.operators.prevalence import roll_up_counts, count_comments
from reviewlens.operators.tagging import (
    filter_flagged,
    with_category,
    with_refactoring_flag,
)
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.schemas import TABLES
from reviewlens.sources.scratch import materialize
from reviewlens.sources.tables import read_table

# Subfolders of the output folder that the two detector jobs write to.
PR_DETECTIONS = "pr_detections"
COMMIT_DETECTIONS = "commit_detections"


class Study:
    """Lazy views over the source tables. Spark prunes the columns that a query does not use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
    ):
        self.spark = spark
        self.scope = scope
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a source table, dropping undeclared columns to avoid name collisions in joins."""
        df = read_table(self.spark, self._data_dir, name)
        undeclared_cols = set(df.columns) - set(TABLES[name].columns)
        return df.drop(*undeclared_cols) if undeclared_cols else df

    @cached_property
    def comments(self) -> DataFrame:
        """Every comment row, with ``is_refactoring`` and, if it is flagged, its ``category``."""
        return with_category(
            with_refactoring_flag(self.untagged_comments, self.scope.labels)
        )

    @cached_property
    def untagged_comments(self) -> DataFrame:
        """Every comment row, with ``id`` renamed to ``comment_id``."""
        return self.table("pr_review_comments").withColumnRenamed("id", "comment_id")

    def distinct_comments(self, *columns: Column | str) -> DataFrame:
        """Deduplicate comments after tagging, so that comment bodies are not shuffled."""
        return self.comments.select(
            "comment_id", REVIEW_KEY, "is_refactoring", *columns
        ).distinct()

    @cached_property
    def flagged_comments(self) -> DataFrame:
        """The comment rows that match a refactoring keyword."""
        return filter_flagged(self.untagged_comments, self.scope.labels)

    @cached_property
    def prs(self) -> DataFrame:
        """Every pull request, keyed by ``pr_id``; no column name collides with a comment column."""
        renames = {"id": "pr_id", "created_at": "opened_at"}
        return (
            self.table("pull_request")
            .drop("user_login", "body")
            .withColumnsRenamed(renames)
        )

    @cached_property
    def agent_prs(self) -> DataFrame:
        """The pull requests opened by the agents in scope."""
        return linking.filter_by_agent(self.prs, self.scope.agents)

    @cached_property
    def repositories(self) -> DataFrame:
        """Every repository's ``repo_id``, ``full_name`` and ``language``."""
        return self.table("repository").selectExpr(
            "id AS repo_id", "full_name", "language"
        )

    @cached_property
    def supported_prs(self) -> DataFrame:
        """The agent PRs in the languages that the detector supports, with repository columns."""
        supported_repos = self.repositories.where(
            F.col("language").isin(list(self.scope.languages))
        )
        return self.agent_prs.join(supported_repos, "repo_id")

    @cached_property
    def supported_commits(self) -> DataFrame:
        """The distinct commits of each supported PR, with the name of its repository."""
        commits = self.table("pr_commits").join(self.supported_prs, "pr_id")
        return commits.select("pr_id", "full_name", "sha").distinct()

    @cached_property
    def cohort(self) -> DataFrame:
        """The supported PRs that received at least one refactoring comment."""
        flagged_prs = self.pr_tallies().where("n_flagged > 0")
        return self.supported_prs.join(flagged_prs, "pr_id", "left_semi")

    @cached_property
    def reviews(self) -> DataFrame:
        """Every review's key, ``pr_id`` and ``submitted_at``."""
        return self.table("pr_reviews").selectExpr(
            f"id AS {REVIEW_KEY}", "pr_id", "submitted_at"
        )

    def reviews_of(self, prs: DataFrame) -> DataFrame:
        """Inner-join the reviews to ``prs`` on ``pr_id``."""
        return self.reviews.join(prs, "pr_id")

    def on(self, prs: DataFrame, df: DataFrame) -> DataFrame:
        """Inner-join ``df`` to the reviews of ``prs``, adding the review and PR columns.

        Reviews are joined to PRs first, so that the larger comments table is shuffled only once.
        """
        return df.join(self.reviews_of(prs), REVIEW_KEY)

    def pr_tallies(self, comments: DataFrame | None = None) -> DataFrame:
        """Compute ``n_comments`` and ``n_flagged`` for each ``pr_id`` that has a comment."""
        counts_by_review = count_comments(
            self.comments if comments is None else comments, REVIEW_KEY
        )
        return roll_up_counts(counts_by_review.join(self.reviews, REVIEW_KEY), "pr_id")

    def followups(self, *columns: str, comments: DataFrame | None = None) -> FollowUps:
        """Build ``FollowUps`` from the suggestions and the timeline, keeping the extra ``columns``.

        A suggestion is a distinct flagged comment on a file (``comment_path``) of a supported PR,
        in a review that has a timestamp. Pass flagged ``comments`` to supply custom columns.
        """
        comments = self.flagged_comments if comments is None else comments
        file_comments = comments.dropna(subset="path").withColumnRenamed(
            "path", "comment_path"
        )
        comment_cols = [name for name in columns if name in file_comments.columns]
        deduplicated = file_comments.select(
            "comment_id", REVIEW_KEY, *comment_cols
        ).distinct()
        suggestions = filter_timestamped_comments(
            self.on(self.supported_prs, deduplicated)
        )
        projected = suggestions.select("comment_id", "pr_id", "submitted_at", *columns)
        return FollowUps(projected, self.table("pr_timeline"), self.scope.fill_rule)

    def narrowed_to(self, prs: DataFrame) -> "Study":
        """Return a study limited to these supported PRs and flagged comments, both materialized.

        Its cohort and suggestions share a single scan of the PRs and comment bodies; the bodies
        are not materialized. Extra columns on ``prs`` propagate to both the cohort and suggestions.
        """
        filtered_study = Study(self.spark, self._data_dir, self.scope)
        filtered_study.supported_prs = materialize(prs)
        filtered_study.untagged_comments = self.flagged_comments
        tagged = filtered_study.comments.select(
            "comment_id", REVIEW_KEY, "path", "is_refactoring"
        )
        filtered_study.comments = filtered_study.flagged_comments = materialize(tagged)
        return filtered_study

    @cached_property
    def runs(self) -> DataFrame:
        """The source detector runs, unioned with any results saved by this package's jobs."""
        runs = self.table("detector_runs")
        if detections_dir := self.scope.detections_dir:
            read_documents = partial(saved_documents, self.spark)
            if pr_documents := read_documents(
                f"{detections_dir}/{PR_DETECTIONS}/attempts", "pr_id long"
            ):
                runs = runs.unionByName(
                    _documents_to_runs(pr_documents.withColumn("sha", F.lit(None)))
                )
            key_schema = "full_name string, sha string"
            if commit_documents := read_documents(
                f"{detections_dir}/{COMMIT_DETECTIONS}/attempts", key_schema
            ):
                matched_documents = commit_documents.join(
                    self.supported_commits, ["full_name", "sha"]
                )
                runs = runs.unionByName(_documents_to_runs(matched_documents))
        return runs


def _documents_to_runs(documents: DataFrame) -> DataFrame:
    run_id = F.xxhash64("pr_id", "sha").alias("run_id")
    return documents.select(run_id, "pr_id", "sha", "finished_at", "content")
