"""Streaming results must match batch results for any arrival order, restart or replay."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewlens.cli import main
from reviewlens.plans import sql
from reviewlens.plans.study import Study
from reviewlens.sources.stored import KeyedTable
from reviewlens.sources.tables import read_table
from reviewlens.streaming.comments import (
    CommentTagging,
    DailyCategories,
    PrCounts,
    PrevalenceByAgent,
)
from reviewlens.streaming.detections import DetectorResults
from reviewlens.streaming.incremental import PrCommentCounts
from reviewlens.streaming.job import read_landing_stream
from reviewlens.streaming.timeline import FollowUpCounts, TimelineState
from tests.support import assert_equals_sql, read_records, write_table

COMMENTS_TABLE = "pr_review_comments"


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path):
    """Run two micro-batches, delete the second's checkpoint commit, and restart with a third."""

    def run(job_class, tables, *start_args):
        for parts in ((0, 1), (2,)):
            for table in tables:
                for part in parts:
                    rows = read_records(awkward_dir, table)[part::3]
                    write_table(tmp_path / table / f"{part}.parquet", table, rows)
            for commit_file in (tmp_path / "job/progress/commits").glob("*1*"):
                commit_file.unlink()
            job = job_class(spark, f"{tmp_path}/job")
            streams = (
                read_landing_stream(spark, f"{tmp_path}/{table}", table, 1)
                for table in tables
            )
            query = job.start(*streams, *start_args)
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return job

    return run


def assert_equals_streaming_sql(result_df, data_dir, statement_name):
    assert_equals_sql(
        result_df, data_dir, sql.load_statement(statement_name, "reviewlens.streaming")
    )


def test_each_comment_is_tagged_once(interrupted, awkward_dir):
    assert_equals_streaming_sql(
        interrupted(CommentTagging, [COMMENTS_TABLE]).result(),
        awkward_dir,
        "tagged_once",
    )


def test_late_comments_update_daily_counts(interrupted, awkward_dir):
    assert_equals_streaming_sql(
        interrupted(DailyCategories, [COMMENTS_TABLE]).result(),
        awkward_dir,
        "daily_categories",
    )


def test_prevalence_matches_batch_query(spark, interrupted, awkward_dir):
    job = interrupted(PrevalenceByAgent, [COMMENTS_TABLE], Study(spark, awkward_dir))
    assert_equals_sql(
        job.result(), awkward_dir, sql.load_statement("prevalence_by_agent")
    )


def test_late_event_does_not_overwrite_newer_state(interrupted, awkward_dir):
    assert_equals_streaming_sql(
        interrupted(TimelineState, ["pr_timeline"]).result(),
        awkward_dir,
        "timeline_state",
    )


def test_late_events_update_followup_counts(spark, interrupted, awkward_dir):
    job = interrupted(
        FollowUpCounts, [COMMENTS_TABLE, "pr_timeline"], Study(spark, awkward_dir)
    )
    assert_equals_streaming_sql(job.result(), awkward_dir, "followup_counts")


def test_malformed_runs_are_quarantined_once(interrupted, awkward_dir):
    job = interrupted(DetectorResults, ["detector_runs"])
    assert_equals_streaming_sql(job.result(), awkward_dir, "newest_runs")
    assert_equals_streaming_sql(job.quarantined(), awkward_dir, "unreadable_runs")


def test_each_batch_is_merged_into_pr_counts_once(spark, interrupted, awkward_dir):
    job = interrupted(PrCounts, [COMMENTS_TABLE], Study(spark, awkward_dir))
    assert_equals_streaming_sql(job.result(), awkward_dir, "pr_comment_counts")


def test_merge_handles_overlapping_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    comments_df, reviews_df = (
        read_table(spark, awkward_dir, name) for name in (COMMENTS_TABLE, "pr_reviews")
    )
    batches = [
        comments_df.where(predicate)
        for predicate in ("id < 200", "id > 150", "id > 150")
    ]
    counts = PrCommentCounts(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Delivery 0"):
        counts.merge(1, batches[1], reviews_df)
    counts.merge(0, batches[0], reviews_df)

    def fail_upsert(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", fail_upsert)
        counts.merge(1, batches[1], reviews_df)

    resumed_counts = PrCommentCounts(spark, str(tmp_path))
    for batch_id, batch_df in enumerate(batches):
        resumed_counts.merge(batch_id, batch_df, reviews_df)
    assert_equals_streaming_sql(
        resumed_counts.result(), awkward_dir, "pr_comment_counts"
    )


def test_cli_runs_streaming_job(spark, awkward_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "reviewlens")
    table = "detector_runs"
    write_table(
        tmp_path / f"{table}.parquet/0.parquet", table, read_records(awkward_dir, table)
    )
    main(["stream", "detector_results", str(tmp_path), "--output", f"{tmp_path}/out"])
    result_df = DetectorResults(spark, f"{tmp_path}/out/detector_results").result()
    assert_equals_streaming_sql(result_df, awkward_dir, "newest_runs")


def test_column_aliases_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    stream_df = read_landing_stream(spark, f"{tmp_path}/landing", COMMENTS_TABLE)
    for index, column_name in enumerate(("user_type", "author_association")):
        comment = {
            "id": index,
            "body": "rename",
            column_name: "Bot",
            "created_at": "2025-01-01T00:00:00Z",
        }
        pq.write_table(
            pa.Table.from_pylist([comment]), tmp_path / f"landing/{index}.parquet"
        )
    job = DailyCategories(spark, f"{tmp_path}/job")
    job.start(stream_df).awaitTermination()
    assert job.result().select("n_comments", "n_bot").collect() == [(2, 2)]


def test_stream_fails_on_file_missing_required_column(spark, awkward_dir, tmp_path):
    events = pq.read_table(f"{awkward_dir}/pr_timeline.parquet")
    pq.write_table(events, tmp_path / "0.parquet")
    stream_df = read_landing_stream(spark, str(tmp_path), "pr_timeline")
    pq.write_table(events.drop_columns("seq"), tmp_path / "1.parquet")
    with pytest.raises(StreamingQueryException, match=r"\['seq'\] in \S*1.parquet"):
        TimelineState(spark, f"{tmp_path}/_job").start(stream_df).awaitTermination()
