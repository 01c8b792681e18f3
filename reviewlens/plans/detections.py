"""Run the refactoring detector and report its results, coverage and pending work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import detections
from reviewlens.operators.detector import DetectorLimits, run_detector
from reviewlens.operators.ranking import max_row_per_group
from reviewlens.operators.sandbox import Detector
from reviewlens.plans.study import COMMIT_DETECTIONS, PR_DETECTIONS, Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.bundles import publish_bundle
from reviewlens.sources.detector_files import read_checkpoint_files
from reviewlens.sources.scratch import materialize, new_scratch_path
from reviewlens.sources.stored import KeyedTable
from reviewlens.sources.tables import read_table

PR_LIMITS = DetectorLimits(timeout=300)
COMMIT_LIMITS = DetectorLimits(timeout=120)


def checkpoint_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each parseable saved checkpoint."""
    entries = detections.explode_checkpoints(
        read_table(spark, data_dir, "detector_checkpoints")
    )
    return entries.selectExpr(
        "checkpoint_id",
        "saved_at",
        "entry_key",
        "pr_id",
        "document IS NOT NULL AS has_result",
        "n_commits",
        "n_refactorings",
    )


def flatten_detections(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return one row per detected refactoring, with its left (before) and right (after) files."""
    return detections.extract_refactorings(
        Study(spark, data_dir, scope).runs
    ).withColumns(
        {
            "left_files": F.array_join("left_files", ";"),
            "right_files": F.array_join("right_files", ";"),
            "n_left": F.size("left_files"),
            "n_right": F.size("right_files"),
        }
    )


def detections_per_pr(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the commit and refactoring counts from each PR's latest parseable run."""
    results = detections.run_results(Study(spark, data_dir, scope).runs)
    return detections.get_latest_results(results).selectExpr(
        "pr_id", "origin_id AS run_id", "n_commits", "n_refactorings"
    )


def detection_coverage(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize how many cohort PRs have a detector result."""
    return detections.summarize_coverage(
        _get_detection_progress(Study(spark, data_dir, scope))
    )


def pending_detector_work(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    trial_size: int = 5,
) -> DataFrame:
    """Return cohort PRs without a result, marking the first ``trial_size`` by ID for a trial run."""
    pending = materialize(
        _get_detection_progress(Study(spark, data_dir, scope))
        .where("NOT is_analysed")
        .select("pr_id", "number", "full_name", "n_failed_runs", "last_failed_at")
    )
    max_trial_pr_id = (
        pending.orderBy("pr_id").limit(trial_size).agg(F.max("pr_id")).scalar()
    )
    return pending.withColumn(
        "in_trial", F.coalesce(F.col("pr_id") <= max_trial_pr_id, F.lit(False))
    )


def detector_results_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Job: upsert checkpoints, then runs, into the table of latest results per PR."""
    output_dir = output_dir or new_scratch_path(spark, "detector-results")
    results_table = KeyedTable(
        spark,
        f"{output_dir}/detector_results",
        detections.RESULT_SCHEMA,
        ["pr_id"],
        detections.RESULT_PRECEDENCE,
    )
    for candidates in _load_saved_results(
        Study(spark, data_dir, scope.with_detections_in(output_dir))
    ):
        results_table.upsert(detections.get_latest_results(candidates))
    return results_table.read().drop("document")


def detect_prs(
    spark: SparkSession,
    data_dir: str,
    detector: Detector,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    limits: DetectorLimits = PR_LIMITS,
    trial_size: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Job: run a detector over the cohort's PRs, skipping those that already have a result.

    ``status`` is the source of a PR's result (``checkpoint``, ``saved`` or ``detected``) or the
    failure reason (``error`` or ``timeout``). Rerun with the same ``output_dir`` to resume.
    ``trial_size`` limits the run to that many pending PRs, for testing a detector.
    ``checkpoint`` is the path to a checkpoint file, or a directory of them, from an earlier session.
    """
    output_dir = output_dir or new_scratch_path(spark, "detector")
    detections_dir = f"{output_dir}/{PR_DETECTIONS}"
    study = Study(spark, data_dir, scope)
    selected_prs = study.cohort
    if trial_size is not None:
        resume_scope = scope.with_detections_in(output_dir)
        selected_prs = pending_detector_work(
            spark, data_dir, resume_scope, trial_size
        ).where("in_trial")
    requests = selected_prs.select("pr_id", "full_name", "number")
    saved_results = DataFrame.union(*_load_saved_results(study, checkpoint)).selectExpr(
        "*",
        "origin = 'checkpoint' AS preferred",
        "if(origin = 'run', 'saved', origin) AS status",
    )
    preferred_results = max_row_per_group(
        saved_results, ["pr_id"], ["preferred", "result_at", "origin_id"]
    )
    return _run_pending_detections(
        requests,
        preferred_results,
        ["pr_id"],
        "number",
        detector,
        detections_dir,
        limits,
    )


def detect_commits(
    spark: SparkSession,
    data_dir: str,
    detector: Detector,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    limits: DetectorLimits = COMMIT_LIMITS,
) -> DataFrame:
    """Job: run a detector once per commit of the supported PRs, reusing saved output.

    Commits are deduplicated by repository and full SHA, so one shared by several PRs is analyzed once.
    """
    detections_dir = (
        f"{output_dir or new_scratch_path(spark, 'detector')}/{COMMIT_DETECTIONS}"
    )
    study = Study(spark, data_dir, scope)
    keys = ["full_name", "sha"]
    requests = study.supported_commits.select(keys).distinct()
    saved_results = (
        detections.parse_valid_runs(study.runs.dropna(subset="sha"))
        .join(study.prs.join(study.repositories, "repo_id"), "pr_id")
        .withColumn("status", F.lit("saved"))
    )
    latest_results = max_row_per_group(saved_results, keys, ["finished_at", "run_id"])
    return _run_pending_detections(
        requests,
        latest_results,
        keys,
        "sha",
        detector,
        detections_dir,
        limits,
        unique_keys=True,
    )


def _run_pending_detections(
    requests: DataFrame,
    saved_results: DataFrame,
    keys: list[str],
    target: str,
    detector: Detector,
    detections_dir: str,
    limits: DetectorLimits,
    unique_keys: bool = False,
) -> DataFrame:
    """Run the detector on requests without a saved result and publish a coverage and failure report."""
    saved_statuses = saved_results.select(*keys, "status", "n_refactorings")
    request_statuses = materialize(requests.join(saved_statuses, keys, "left"))
    pending = request_statuses.where("status IS NULL").select(requests.columns)
    new_results = run_detector(
        pending,
        keys,
        target,
        detector,
        f"{detections_dir}/attempts",
        limits,
        unique_keys,
    )
    all_results = request_statuses.where("status IS NOT NULL").unionByName(
        new_results.drop("content")
    )
    failures_by_status = new_results.where("status != 'detected'").groupBy("status")
    coverage_flags = all_results.selectExpr("n_refactorings IS NOT NULL AS is_analysed")
    report = {
        "coverage": detections.summarize_coverage(coverage_flags),
        "failures": failures_by_status.agg(
            F.count("*").alias("n_calls"), F.min("content").alias("example")
        ),
    }
    publish_bundle(report, f"{detections_dir}/report").log(*report)
    return all_results


def _load_saved_results(
    study: Study, checkpoint: str | None = None
) -> tuple[DataFrame, DataFrame]:
    checkpoints = study.table("detector_checkpoints")
    if checkpoint:
        checkpoints = checkpoints.unionByName(
            read_checkpoint_files(study.spark, checkpoint)
        )
    return detections.checkpoint_results(checkpoints), detections.run_results(
        study.runs
    )


def _get_detection_progress(study: Study) -> DataFrame:
    """Return cohort PRs with their ``is_analysed`` flag, failed run count and last failure time."""
    runs = detections.with_document(detections.filter_whole_pr_runs(study.runs))
    checkpoint_results = detections.checkpoint_results(
        study.table("detector_checkpoints")
    )
    attempts = runs.selectExpr(
        "pr_id", "if(document IS NULL, finished_at, NULL) AS failed_at"
    )
    attempts = attempts.union(
        checkpoint_results.selectExpr("pr_id", "NULL AS failed_at")
    )
    pr_progress = attempts.groupBy("pr_id").agg(
        F.bool_or(F.isnull("failed_at")).alias("is_analysed"),
        F.count("failed_at").alias("n_failed_runs"),
        F.max("failed_at").alias("last_failed_at"),
    )
    no_attempt_defaults = {"is_analysed": False, "n_failed_runs": 0}
    return study.cohort.join(pr_progress, "pr_id", "left").fillna(no_attempt_defaults)
