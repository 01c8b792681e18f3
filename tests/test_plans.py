"""Test which data query plans shuffle and that results are independent of partitioning."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens import Scope
from reviewlens.cli import discover_queries
from reviewlens.operators import rollups
from reviewlens.operators.profiling import compute_sheet_widths
from reviewlens.operators.skew import aggregate_colocated
from reviewlens.plans import base_tables, reports
from reviewlens.session import temporary_settings
from reviewlens.sources.bundles import sanitize_for_spreadsheet
from reviewlens.sources.schemas import TABLES
from reviewlens.sources.scratch import materialize
from tests.support import (
    create_df,
    get_shuffled_columns,
    collect_row_counts,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("keyword_validation", 0),
        ("pr_keyword_validation", 0),
        ("corrected_prevalence", 0),
        ("label_precision", 0),
        ("lexicon_candidate_words", 1),
        ("agent_comments", 1),
        ("all_comments_linked", 1),
    ],
)
def test_comment_bodies_are_shuffled_at_most_once(
    spark, sample_dir, monkeypatch, name, n_shuffles
):
    for module in ("validation", "lexicon"):
        monkeypatch.setattr(f"reviewlens.plans.{module}.materialize", lambda df: df)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffled_columns(discover_queries()[name](spark, sample_dir))
    comment_shuffles = [
        columns for columns in shuffles if columns.keys() & {"comment_id", "path"}
    ]
    assert (
        comment_shuffles
        and sum("string" in types.values() for types in comment_shuffles) == n_shuffles
    )


def test_base_sheet_widths_are_computed_without_shuffling_text(spark, tmp_path):
    # Synthetic text, including control characters. Unmatched rows have the longest values.
    repositories = [(1, "o/r", "Java"), (2, "o/" + "r" * 50, "Python")]
    prs = [
        (1, 1, "Devin", "\x00" + "é" * 40_000),
        (22, None, "Devin", None),
        (3, 2, None, ""),
    ]
    comments = [(1, 1, "a\x01\n😀"), (1, 1, "a\x01\n😀"), (-20, 1, None)]
    comments += [
        (1000 + n, review_id, "x" * 50) for n, review_id in enumerate((None, 3, 4, 5))
    ]
    data_dir = write_tables(
        tmp_path,
        repository=[
            dict(zip(("id", "full_name", "language"), row)) for row in repositories
        ],
        pull_request=[
            dict(zip(("id", "repo_id", "agent", "body"), row)) for row in prs * 2
        ],
        pr_review_comments=[
            dict(zip(("id", "pull_request_review_id", "body"), row)) for row in comments
        ],
    )
    reviews = {"id": [1, 3, 4], "pr_id": [1, 3, None], "score.mean": [1e7, 1e12, None]}
    pq.write_table(pa.table(reviews), tmp_path / "pr_reviews.parquet")
    table_builders = (
        base_tables.agent_prs,
        base_tables.agent_comments,
        base_tables.java_python_prs,
    )
    full_sheets = {
        name: sanitize_for_spreadsheet(build_table(spark, data_dir))
        for name, build_table in zip(base_tables.SHEET_NAMES.values(), table_builders)
    }

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        widths_df = reports.export_sheet_widths(spark, data_dir)
        join_shuffles = [
            columns for columns in get_shuffled_columns(widths_df) if "id" in columns
        ]
        actual_widths = [
            row for row in collect_row_counts(widths_df) if row[0] in full_sheets
        ]
    assert sorted(actual_widths) == sorted(
        collect_row_counts(compute_sheet_widths(full_sheets))
    )
    max_lengths = {
        name: n
        for sheet, _, name, n, _ in actual_widths
        if sheet == "Comments_Reviews_PRs"
    }
    assert [max_lengths[name] for name in ("id_comment", "score.mean", "body_pr")] == [
        3,
        10,
        32_767,
    ]
    assert join_shuffles and not any(
        "string" in columns.values() for columns in join_shuffles
    )


def test_pr_rollup_for_sheet_widths_uses_one_shuffle(spark, awkward_dir, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(reports, "materialize", spy_materialize)
    reports.export_sheet_widths(spark, awkward_dir)
    [prs_df] = [df for df in materialized_dfs if "comment_previews" in df.columns]
    assert collect_row_counts(prs_df) == collect_row_counts(
        reports.report_prs(spark, awkward_dir)
    )
    assert len(get_shuffled_columns(prs_df)) == 1


def test_colocated_aggregation_pre_aggregates_hot_pr_keys(spark, hot_keys):
    # The comments are synthetic.
    tagged_rows = [
        (pr_id, str(n % 40), "Devin", None, f"user{n % 3}", "User", None, body, "Mov*")
        for n, (pr_id, body) in enumerate(
            [("1", "Move it")] * 50 + [(None, None), ("", "")] * 2
        )
    ]
    comments_df = rollups.enrich_comments(
        create_df(spark, TABLES["tagged_comments"].ddl, tagged_rows)
    )
    prs_df = aggregate_colocated(comments_df, ["pr_id"], rollups.by_pr)
    assert collect_row_counts(prs_df) == collect_row_counts(rollups.by_pr(comments_df))
    assert any("value" in columns for columns in get_shuffled_columns(prs_df))


def test_topics_are_independent_of_partitioning(spark, large_dir):
    def collect_topics(n_partitions):
        settings = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with temporary_settings(spark, settings):
            return sorted(
                discover_queries()["uncategorized_comment_topics"](
                    spark, large_dir
                ).collect()
            )

    assert collect_topics(2) == collect_topics(7)


@pytest.mark.parametrize(("rule", "sha"), [("forward", "c3"), ("backward", "c2")])
def test_fill_rule_determines_followup_commits(spark, tmp_path, rule, sha):
    ten_am = "2025-03-01T10:00:00Z"
    eleven_am = "2025-03-01T11:00:00Z"
    events = [
        ("c1", None),
        (None, ten_am),
        ("c2", "bad"),
        (None, eleven_am),
        ("c3", None),
    ]
    data_dir = write_tables(
        tmp_path,
        repository=[{"id": 1, "full_name": "o/r", "language": "Java"}],
        pull_request=[{"id": 1, "number": 1, "repo_id": 1, "agent": "Devin"}],
        pr_reviews=[{"id": 1, "pr_id": 1, "submitted_at": ten_am}],
        pr_review_comments=[
            {"id": 1, "pull_request_review_id": 1, "path": "A", "body": "Move it"}
        ],
        pr_timeline=[
            dict(
                seq=n,
                pr_id=1,
                event="committed" if commit_id else "reviewed",
                commit_id=commit_id,
                created_at=timestamp,
            )
            for n, (commit_id, timestamp) in enumerate(events)
        ],
    )
    followups_df = discover_queries()["followups_per_comment"](
        spark, data_dir, scope=Scope(fill_rule=rule)
    )
    assert followups_df.first().followup_shas == sha
