"""Tests for running a user-supplied detector, using fake detectors and synthetic output."""

import json
import os
import signal
import sys
import time
from collections import Counter
from contextlib import closing
from functools import partial

import pytest

from reviewlens import Scope
from reviewlens.operators.detections import DetectorFolder
from reviewlens.operators.detector import DetectorLimits, WorkQueue, run_detector
from reviewlens.operators.sandbox import CommandDetector, Sandbox
from reviewlens.plans.detections import detect_commits, detect_prs, flatten_detections
from reviewlens.plans.outcomes import outcomes_from_detector_folder, suggestion_outcomes
from reviewlens.session import temporary_settings
from reviewlens.sources.bundles import read_published
from reviewlens.sources.detector_files import read_detector_folder
from reviewlens.sources.stored import AppendTable
from reviewlens.sources.tables import read_table
from reviewlens.vocabulary import ABANDONED, APPLIED_CONFIRMED
from tests.support import (
    create_df,
    query,
    count_scanned_rows,
    get_shuffled_columns,
    collect_row_counts,
    write_tables,
)


def make_recording_detector(call_log, fails=lambda target: False, seconds=0.0):
    """Create a fake detector that logs each call's target, start time and end time to a file."""
    call_log.write_text("")

    def detector(repository, target):
        start_time = time.time()
        time.sleep(seconds)
        with open(call_log, "a") as file:
            file.write(f"{repository}@{target} {start_time} {time.time()}\n")
        if fails(target):
            raise RuntimeError("no such repository")
        return {"commits": [{"refactorings": [{}, {}]}]}

    return detector


def count_calls(call_log):
    return Counter(line.split()[0] for line in call_log.read_text().splitlines())


def run_and_collect(spark, detector, output_dir, n_items, limits):
    work_df = create_df(
        spark, "full_name string, number long", [("o/r", n) for n in range(n_items)]
    )
    result_df = run_detector(
        work_df, ["number"], "number", detector, f"{output_dir}/attempts", limits
    )
    return {row.number: (row.status, row.n_refactorings) for row in result_df.collect()}


def test_failures_are_isolated_per_call(spark, tmp_path):
    def detector(repository, number):
        if number == 0:
            time.sleep(600)
        if number == 1:
            raise TimeoutError
        if number == 2:
            os._exit(1)
        return {3: '{"commits": [', 4: None, 5: object(), 6: "\ud800"}.get(number, "{}")

    statuses = run_and_collect(
        spark, detector, tmp_path, 9, DetectorLimits(timeout=2, concurrency=1)
    )
    failures = [("timeout", None)] * 2 + [("error", None)] * 5
    assert statuses == dict(enumerate(failures + [("detected", 0)] * 2))


def test_task_retry_saves_each_result_exactly_once(spark, tmp_path):
    crash_marker = tmp_path / "lost"

    def detector(repository, number):
        if number == 3 and not crash_marker.exists():
            crash_marker.touch()
            os.kill(os.getppid(), signal.SIGKILL)
        return {}

    statuses = run_and_collect(
        spark, detector, tmp_path, 8, DetectorLimits(timeout=30, concurrency=2)
    )
    assert crash_marker.exists() and statuses == dict.fromkeys(
        range(8), ("detected", 0)
    )
    assert AppendTable(spark, f"{tmp_path}/attempts", "number long").read().count() == 8


def test_concurrency_limit_is_enforced(spark, tmp_path):
    call_log = tmp_path / "journal"
    run_and_collect(
        spark,
        make_recording_detector(call_log, seconds=0.15),
        tmp_path,
        12,
        DetectorLimits(timeout=30, concurrency=2),
    )
    intervals = [
        tuple(map(float, line.split()[1:]))
        for line in call_log.read_text().splitlines()
    ]
    assert len(intervals) == 12
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 2
    )


def test_interrupted_run_resumes_without_repeating_saved_calls(
    spark, tmp_path, monkeypatch
):
    call_log = tmp_path / "journal"
    detector = make_recording_detector(call_log)
    limits = DetectorLimits(timeout=30, concurrency=2)
    original_append = AppendTable.append

    def append_then_interrupt(table, df):
        original_append(table, df)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(AppendTable, "append", append_then_interrupt)
        run_and_collect(spark, detector, tmp_path, 30, limits)
    assert 0 < len(count_calls(call_log)) < 30
    assert run_and_collect(spark, detector, tmp_path, 30, limits) == dict.fromkeys(
        range(30), ("detected", 2)
    )
    assert count_calls(call_log) == Counter(f"o/r@{number}" for number in range(30))


def test_detect_prs_skips_existing_results_and_retries_failures(
    spark, awkward_dir, tmp_path
):
    call_log = tmp_path / "journal"
    output_dir = str(tmp_path)
    requested = query(
        awkward_dir,
        """SELECT pr_id, full_name, number, replace(origin, 'run', 'saved'), n_refactorings
           FROM cohort LEFT JOIN results USING (pr_id)
           QUALIFY 1 = row_number() OVER (PARTITION BY pr_id
                                          ORDER BY origin, result_at DESC, origin_id DESC)""",
    )
    completed = [row for row in requested if row[3]]
    pending = [row[:3] for row in requested if not row[3]]

    first_run_df = detect_prs(
        spark,
        awkward_dir,
        make_recording_detector(call_log, fails=lambda n: n % 2),
        output_dir,
    )
    attempted = [
        (*pr, "error", None) if pr[2] % 2 else (*pr, "detected", 2) for pr in pending
    ]
    assert collect_row_counts(first_run_df) == Counter(completed + attempted)
    assert count_calls(call_log) == Counter(
        f"{name}@{number}" for _, name, number in pending
    )
    failure_row = read_published(
        spark, f"{output_dir}/pr_detections/report", "failures"
    ).first()
    assert failure_row.status == "error" and "no such repository" in failure_row.example

    second_run_df = detect_prs(
        spark, awkward_dir, make_recording_detector(call_log), output_dir
    )
    assert collect_row_counts(second_run_df) == Counter(
        completed + [(*pr, "detected", 2) for pr in pending]
    )
    assert (
        count_calls(call_log)
        == Counter(f"{name}@{n}" for _, name, n in pending if n % 2)
        != Counter()
    )
    coverage_df = read_published(
        spark, f"{output_dir}/pr_detections/report", "coverage"
    )
    assert coverage_df.first() == (len(requested), len(requested), 0, 100.0)

    trial_df = detect_prs(
        spark, awkward_dir, make_recording_detector(call_log), trial_size=2
    )
    assert sorted(row[:3] for row in trial_df.collect()) == sorted(pending)[:2]
    assert count_calls(call_log) == Counter(
        f"{name}@{number}" for _, name, number in sorted(pending)[:2]
    )

    checkpoint = tmp_path / "progress.json"
    checkpoint.write_text(json.dumps({pr_id: {} for pr_id, *_ in requested}))
    resumed_df = detect_prs(
        spark,
        awkward_dir,
        make_recording_detector(call_log),
        checkpoint=str(checkpoint),
    )
    assert {row.status for row in resumed_df.where("pr_id >= 0").collect()} == {
        "checkpoint"
    }


def test_batch_read_avoids_full_queue_scan(spark):
    queue = WorkQueue(spark.range(500_000), ["id"], n_lanes=4)
    queue.advance(queue.next_wave(10).where("turn != 39"))
    batch_df = queue.next_wave(2)
    assert sorted(row.turn for row in batch_df.collect()) == list(range(39, 47))
    assert count_scanned_rows(batch_df) <= 25_000


def test_queue_is_randomized_and_indexed_within_partitions(spark):
    queue = WorkQueue(spark.range(200, numPartitions=2), ["id"], n_lanes=1)
    ids, positions = zip(*queue.next_wave(200).collect())
    assert list(positions) == sorted(ids) == list(range(200))
    assert list(ids[:100]) != sorted(ids[:100]) == list(range(100))


def test_result_join_drops_null_keys_and_fans_out_duplicate_keys(spark, tmp_path):
    work_df = create_df(
        spark, "full_name string, number long", [("o/r", n) for n in (1, 1, 2, None)]
    )
    result_df = run_detector(
        work_df,
        ["number"],
        "number",
        lambda *_: {},
        str(tmp_path),
        DetectorLimits(30, 1),
    )
    assert Counter(row.number for row in result_df.collect()) == {1: 4, 2: 1}


def test_save_interval_is_respected_when_detector_slows_down(spark, tmp_path):
    call_log = tmp_path / "journal"
    call_log.touch()

    def detector(repository, number):
        time.sleep(0.4 * (call_log.stat().st_size >= 40))
        with open(call_log, "a") as file:
            file.write("x")
        return {"ended": time.time()}

    limits = DetectorLimits(timeout=30, concurrency=2, save_interval=1.5)
    assert (
        len(run_and_collect(spark, detector, tmp_path, 70, limits))
        == call_log.stat().st_size
        == 70
    )
    attempts = AppendTable(spark, f"{tmp_path}/attempts", "content string")
    for write_id in range(attempts.folder.next_number()):
        end_times = [
            json.loads(row.content)["ended"]
            for row in attempts.rows_of_write(write_id).collect()
        ]
        assert max(end_times) - min(end_times) < limits.save_interval + 0.6


def test_outcomes_are_computed_from_detector_folder(spark, tmp_path):
    prs = range(1, 6)
    data_dir = write_tables(
        tmp_path / "data",
        repository=[{"id": 1, "full_name": "o/r x", "language": "Java"}],
        pull_request=[
            {"id": n, "number": 10 + n, "repo_id": 1, "agent": "Devin"} for n in prs
        ],
        pr_reviews=[
            {"id": n, "pr_id": n, "submitted_at": "2025-01-01T00:00:00Z"} for n in prs
        ],
        pr_review_comments=[
            {"id": n, "pull_request_review_id": n, "path": "A", "body": "Move it"}
            for n in prs
        ],
        pr_timeline=[
            dict(
                seq=n,
                pr_id=n,
                event="committed",
                commit_id=f"c{n}",
                created_at="2025-01-02T00:00:00Z",
            )
            for n in prs
        ],
    )

    def build_result_json(n):
        commit = {
            "sha1": f"c{n}",
            "refactorings": [{"leftSideLocations": [{"filePath": "A"}]}],
        }
        return json.dumps({"commits": [commit]})

    detector_dir = tmp_path / "detector"
    assert (
        not outcomes_from_detector_folder(spark, data_dir, str(detector_dir))
        .where("analysed")
        .count()
    )
    detector_dir.mkdir()
    for name, content in {
        "pr_o_r x_11.json": build_result_json(1),
        "detector_results.json": f'{{"2": {build_result_json(2)}, "04": {build_result_json(4)}, "5": {{}}}}',
        "commit_c3.json": build_result_json(3),
        "pr_o_r x_14.json": build_result_json(4)[:-1],
        "commit_c4.json": "",
        "checkpoint_1.json": "busy",
        "notes.json": f'{{"4": {build_result_json(4)}}}',
    }.items():
        (detector_dir / name).write_text(content)
    result_df = outcomes_from_detector_folder(
        spark, data_dir, str(detector_dir), str(tmp_path)
    )
    actual = [
        (row.analysed, row.classification == APPLIED_CONFIRMED)
        for row in sorted(result_df.collect())
    ]
    assert actual == [
        (True, True),
        (True, True),
        (False, True),
        (False, False),
        (True, False),
    ]
    read_report = partial(read_published, spark, f"{tmp_path}/folder_outcomes")
    unreadable = sorted(row.name for row in read_report("unreadable_files").collect())
    assert unreadable == ["checkpoint_1.json", "commit_c4.json", "pr_o_r x_14.json"]
    assert read_report("detection_coverage").first() == (5, 3, 2, 60.0)


def test_small_detector_files_are_packed_into_few_partitions(spark, tmp_path):
    for number in range(200):
        (tmp_path / f"commit_{number}.json").write_text("{}")
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": "2",
    }
    with temporary_settings(spark, partition_conf):
        documents_df = DetectorFolder(
            read_detector_folder(spark, str(tmp_path))
        ).commit_documents()
    assert documents_df.count() == 200 and len(documents_df.inputFiles()) <= 3
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


def test_folder_outcomes_scan_prs_and_comments_once(spark, tmp_path, monkeypatch):
    # PR 1 and its comment are duplicated. PRs 2 and 3 are in the cohort but have no suggestion.
    noon = "2025-01-01T12:00:00Z"
    review_times = {1: noon, 2: noon, 3: None, 4: noon, 5: noon}
    comments = [
        (1, 1, "A", "Move it"),
        (1, 1, "A", "Move it"),
        (2, 2, None, "Move it"),
        (3, 3, "A", "Move it"),
        (4, 4, "A", None),
        (5, 5, "A", "Move it"),
        (6, None, "A", "Move it"),
    ]
    fields = ("id", "pull_request_review_id", "path", "body")
    tables = {
        "repository": [{"id": 1, "full_name": "o/r", "language": "Java"}],
        "pull_request": [
            dict(id=n, number=n, repo_id=1, agent="Devin") for n in (1, *review_times)
        ],
        "pr_review_comments": [dict(zip(fields, comment)) for comment in comments],
    }
    reviews = [
        {"id": n, "pr_id": n, "submitted_at": ts} for n, ts in review_times.items()
    ]
    data_dir = write_tables(tmp_path / "data", pr_reviews=reviews, **tables)
    detector_dir = tmp_path / "detector"
    detector_dir.mkdir()
    for number in (1, 2, 4):
        (detector_dir / f"pr_o_r_{number}.json").write_text("{}")
    rows_read = {name: spark.sparkContext.accumulator(0) for name in tables}

    def read_and_count_rows(session, directory, name):
        def count_rows(batches):
            for batch in batches:
                rows_read[name].add(len(batch))
                yield batch

        df = read_table(session, directory, name)
        return df.mapInArrow(count_rows, df.schema) if name in rows_read else df

    monkeypatch.setattr("reviewlens.plans.study.read_table", read_and_count_rows)
    result_df = outcomes_from_detector_folder(
        spark, data_dir, str(detector_dir), str(tmp_path)
    )
    expected = {
        (1, 1, "Devin", True, ABANDONED): 2,
        (5, 5, "Devin", False, ABANDONED): 1,
    }
    assert collect_row_counts(result_df) == expected
    coverage_df = read_published(
        spark, f"{tmp_path}/folder_outcomes", "detection_coverage"
    )
    assert coverage_df.first() == (5, 3, 2, 60.0)
    assert [rows_read[name].value for name in tables] == list(map(len, tables.values()))


def test_commit_shared_by_multiple_prs_is_analysed_once(spark, awkward_dir, tmp_path):
    call_log = tmp_path / "journal"
    commits = query(
        awkward_dir,
        """SELECT full_name, sha, arg_max(n_refactorings, (finished_at, run_id))
           FROM pr_commits JOIN supported_prs USING (pr_id)
           LEFT JOIN (SELECT * FROM runs JOIN pull_request ON id = pr_id
                      JOIN repositories USING (repo_id) WHERE readable) USING (full_name, sha)
           GROUP BY ALL""",
    )
    result_df = detect_commits(
        spark, awkward_dir, make_recording_detector(call_log), str(tmp_path)
    )
    assert collect_row_counts(result_df) == Counter(
        (*commit, "detected", 2) if n is None else (*commit, "saved", n)
        for *commit, n in commits
    )
    assert count_calls(call_log) == Counter(
        f"{name}@{sha}" for name, sha, n in commits if n is None
    )


def test_initial_commit_run_avoids_shuffle_and_matches_resumed_run(spark, tmp_path):
    def write_source_tables(subdir, commits):
        repositories = {1: "o/r", 2: None}
        return write_tables(
            tmp_path / subdir,
            repository=[
                dict(id=n, full_name=r, language="Java")
                for n, r in repositories.items()
            ],
            pull_request=[
                dict(id=n, number=n, repo_id=n, agent="Devin") for n in (1, 1, 2)
            ],
            pr_commits=[{"pr_id": pr_id, "sha": sha} for pr_id, sha in commits],
        )

    detector = make_recording_detector(
        tmp_path / "journal", fails=lambda sha: sha == "b"
    )
    run_job = partial(
        detect_commits, spark, detector=detector, output_dir=f"{tmp_path}/out"
    )
    data_dir = write_source_tables(
        "all", [(1, "a"), (1, "a"), (1, "b"), (1, ""), (1, None), (2, "a")]
    )
    expected = [("o/r", sha, "detected", 2) for sha in ("a", "")] + [
        ("o/r", "b", "error", None)
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        first_run_df = run_job(data_dir)
        assert collect_row_counts(first_run_df) == Counter(expected)
        assert not get_shuffled_columns(first_run_df)
    assert collect_row_counts(run_job(data_dir)) == Counter(expected)
    assert collect_row_counts(
        run_job(write_source_tables("fewer", [(1, "a")]))
    ) == Counter(expected[:1])


@pytest.mark.parametrize("job", [detect_prs, detect_commits])
def test_suggestion_outcomes_use_saved_detections(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "data",
        repository=[{"id": 1, "full_name": "o/r", "language": "Java"}],
        pull_request=[{"id": 1, "number": 1, "repo_id": 1, "agent": "Devin"}],
        pr_reviews=[{"id": 1, "pr_id": 1, "submitted_at": "2025-01-01T00:00:00Z"}],
        pr_review_comments=[
            {"id": 1, "pull_request_review_id": 1, "path": "A", "body": "Move it"}
        ],
        pr_commits=[{"sha": "c", "pr_id": 1}],
        pr_timeline=[
            {
                "seq": 1,
                "pr_id": 1,
                "event": "closed",
                "created_at": "2025-01-02T00:00:00Z",
            },
            {"seq": 2, "pr_id": 1, "event": "committed", "commit_id": "c"},
        ],
    )
    commit = {"sha1": "c", "refactorings": [{"leftSideLocations": [{"filePath": "A"}]}]}
    output_dir = f"{tmp_path}/out"
    job(spark, data_dir, lambda repository, target: {"commits": [commit]}, output_dir)
    assert flatten_detections(spark, data_dir).count() == 0
    assert (
        flatten_detections(spark, data_dir, Scope(detections_dir=output_dir)).count()
        == 1
    )
    assert (
        suggestion_outcomes(spark, data_dir, output_dir).first().classification
        == APPLIED_CONFIRMED
    )


@pytest.mark.filterwarnings("ignore:.*fork.*:DeprecationWarning")
def test_command_is_killed_on_timeout(tmp_path):
    script = "import sys, time; time.sleep(int(sys.argv[2])); open(sys.argv[1], 'w'); print({})"
    detector = CommandDetector(
        [sys.executable, "-c", script, "{repository}", "{target}"]
    )
    with closing(Sandbox(detector, timeout=2)) as sandbox:
        assert sandbox.call(f"{tmp_path}/slow", 3)[0] == "timeout"
        assert sandbox.call(f"{tmp_path}/quick", 0) == ("detected", "{}\n")
        status, reason = sandbox.call(f"{tmp_path}/broken", "not a number")
        assert status == "error" and "invalid literal" in reason
    time.sleep(1.5)
    assert [path.name for path in tmp_path.iterdir()] == ["quick"]
