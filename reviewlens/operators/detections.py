"""Parse a refactoring detector's saved output into DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.documents import (
    CHECKPOINT_SCHEMA,
    DOCUMENT_SCHEMA,
    commit_count,
    parse_json_strict,
    refactoring_count,
)
from reviewlens.functions.numbers import percent
from reviewlens.functions.text import or_empty
from reviewlens.operators.ranking import max_row_per_group
from reviewlens.session import temporary_settings
from reviewlens.sources.detector_files import pr_file_name
from reviewlens.sources.scratch import materialize_as_table

RESULT_SCHEMA = (
    "pr_id long, origin string, origin_id long, result_at timestamp, n_commits long, "
    f"n_refactorings long, document {DOCUMENT_SCHEMA}"
)
# Prefer the latest result. On timestamp ties, "run" outranks "checkpoint" because it sorts later.
RESULT_PRECEDENCE = ("result_at", "origin", "origin_id")
_KEY_MATCHES_PR_ID = "entry_key = string(pr_id)"
# Spark adds a 4 MB open cost per file when packing partitions. Detectors write many small files, so
# the default would create many tiny tasks, each writing a Parquet file that later scans must open.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}


def filter_whole_pr_runs(runs: DataFrame) -> DataFrame:
    """Return runs that analysed a whole pull request rather than a single commit."""
    return runs.where("sha IS NULL")


def with_document(runs: DataFrame) -> DataFrame:
    """Parse ``content`` into ``document`` (null if malformed) and add its counts."""
    return with_counts(
        _with_column_evaluated_once(
            runs, "document", parse_json_strict("content", DOCUMENT_SCHEMA)
        )
    )


def with_counts(df: DataFrame) -> DataFrame:
    """Add ``n_commits`` and ``n_refactorings`` for each ``document``."""
    document = F.col("document")
    return df.withColumns(
        {
            "n_commits": commit_count(document),
            "n_refactorings": refactoring_count(document),
        }
    )


def parse_valid_runs(runs: DataFrame) -> DataFrame:
    """Add ``document`` and its counts, dropping runs whose content is not one complete document."""
    return with_document(runs).where("document IS NOT NULL")


def explode_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Explode each valid checkpoint to one row per key, keeping the last value for duplicates."""
    checkpoint_map = parse_json_strict("content", CHECKPOINT_SCHEMA)
    return with_counts(
        _entries(checkpoints, checkpoint_map, "checkpoint_id", "saved_at")
    )


class DetectorFolder:
    """Detector output files from ``read_detector_folder``, parsed once and materialized."""

    def __init__(self, found: DataFrame):
        is_checkpoint = F.col("kind") == "checkpoint"
        parsed = found.select(
            "name",
            "kind",
            F.when(~is_checkpoint, parse_json_strict("content", DOCUMENT_SCHEMA)).alias(
                "document"
            ),
            F.when(
                is_checkpoint, parse_json_strict("content", CHECKPOINT_SCHEMA)
            ).alias("saved"),
        )
        with temporary_settings(found.sparkSession, _SMALL_FILE_SETTINGS):
            self._files = materialize_as_table(parsed)

    def unreadable(self) -> DataFrame:
        """Return the ``name`` and ``kind`` of each empty or corrupt file."""
        return self._files.where("document IS NULL AND saved IS NULL").select(
            "name", "kind"
        )

    def pr_documents(self, prs: DataFrame) -> DataFrame:
        """Return ``pr_id`` and ``document`` from all checkpoints and files named after ``prs``."""
        pr_filenames = prs.select(
            "pr_id", pr_file_name("full_name", "number").alias("name")
        )
        pr_files = self._files.join(pr_filenames, "name")
        checkpoint_entries = _entries(self._files, F.col("saved")).where(
            _KEY_MATCHES_PR_ID
        )
        return (
            pr_files.select("pr_id", "document")
            .union(checkpoint_entries.select("pr_id", "document"))
            .dropna()
        )

    def commit_documents(self) -> DataFrame:
        """Return the ``document`` from each valid single-commit file."""
        return self._files.where("kind = 'commit'").select("document").dropna()


def run_results(runs: DataFrame) -> DataFrame:
    """Convert valid whole-PR runs to ``RESULT_SCHEMA``."""
    return _to_result_schema(
        parse_valid_runs(filter_whole_pr_runs(runs)), "run", "run_id", "finished_at"
    )


def checkpoint_results(checkpoints: DataFrame) -> DataFrame:
    """Convert checkpoint documents keyed by PR id to ``RESULT_SCHEMA``."""
    entries = explode_checkpoints(checkpoints)
    valid_entries = entries.where(f"document IS NOT NULL AND {_KEY_MATCHES_PR_ID}")
    return _to_result_schema(valid_entries, "checkpoint", "checkpoint_id", "saved_at")


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result for each PR."""
    return max_row_per_group(results, ["pr_id"], RESULT_PRECEDENCE)


def extract_refactorings(runs: DataFrame) -> DataFrame:
    """Return one row per refactoring in each valid run; missing values default to empty."""
    return explode_refactorings(with_document(runs), "run_id", "pr_id")


def explode_refactorings(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each parsed ``document`` to one row per refactoring, retaining ``keep_cols``."""

    def get_file_paths(locations_col: str) -> Column:
        paths = F.transform(F.col(locations_col)["filePath"], or_empty)
        return F.coalesce(paths, F.array().cast("array<string>"))

    return (
        documents.select(*keep_cols, F.inline("document.commits"))
        .select(*keep_cols, "sha1", F.inline("refactorings"))
        .select(
            *keep_cols,
            or_empty("sha1").alias("sha"),
            or_empty("type").alias("type"),
            or_empty("description").alias("description"),
            get_file_paths("leftSideLocations").alias("left_files"),
            get_file_paths("rightSideLocations").alias("right_files"),
        )
    )


def summarize_coverage(requests: DataFrame) -> DataFrame:
    """Return a single-row summary of analysed and pending requests, based on ``is_analysed``."""
    n_analysed = F.count_if("is_analysed")
    return requests.agg(
        F.count("*").alias("n_requested"),
        n_analysed.alias("n_analysed"),
        (F.count("*") - n_analysed).alias("n_pending"),
        percent(n_analysed, F.count("*")).alias("pct_analysed"),
    )


def _entries(
    checkpoints: DataFrame, checkpoint_map: Column, *keep_cols: str
) -> DataFrame:
    indexed_entries = F.transform(
        F.map_entries(checkpoint_map),
        lambda entry, i: F.struct(
            entry["key"].alias("entry_key"),
            i.alias("at"),
            entry["value"].alias("document"),
        ),
    )
    deduplicated_entries = F.filter(
        "entries",
        lambda entry, i: ~entry["entry_key"].eqNullSafe(
            F.get("entries", i + 1)["entry_key"]
        ),
    )
    key = F.col("entry_key")
    return (
        _with_column_evaluated_once(
            checkpoints, "entries", F.sort_array(indexed_entries)
        )
        .select(*keep_cols, F.inline(deduplicated_entries))
        .withColumn(
            "pr_id", F.when(key.rlike(r"\A[0-9]{1,18}\z"), key.try_cast("long"))
        )
        .drop("at")
    )


def _to_result_schema(
    df: DataFrame, origin: str, id_col: str, timestamp_col: str
) -> DataFrame:
    return df.select(
        "pr_id",
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("origin_id"),
        F.col(timestamp_col).alias("result_at"),
        "n_commits",
        "n_refactorings",
        "document",
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    # A generator stops predicate pushdown from copying an expensive expression into every filter.
    return df.withColumn(name, F.explode(F.array(expr)))
