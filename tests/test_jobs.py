"""Tests for job outputs and rerun behaviour."""

import csv
import logging
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens import Scope
from reviewlens.cli import discover_queries, main
from reviewlens.operators import reports as layouts
from reviewlens.operators.detections import RESULT_PRECEDENCE, RESULT_SCHEMA
from reviewlens.plans import (
    base_tables,
    detections,
    followups,
    outcomes,
    prevalence,
    reports,
    sql,
)
from reviewlens.plans.validation import annotation_sample_export, score_labelled_csv
from reviewlens.sources.bundles import get_published_path, read_published
from reviewlens.sources.conform import MissingColumnError
from reviewlens.sources.csv import write_csv
from reviewlens.sources.stored import KeyedTable
from reviewlens.sources.tables import read_table
from tests.support import (
    assert_equals_sql,
    create_df,
    query,
    collect_row_counts,
    write_tables,
)

csv.field_size_limit(10**7)


def read_published_csv(spark, bundle_dir, name):
    """Read a published CSV table without Spark and return its header and rows in file order."""
    header, rows = None, []
    for part_path in sorted(
        Path(get_published_path(spark, str(bundle_dir), name)).glob("*.csv")
    ):
        with open(part_path, newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
        rows += map(tuple, part_rows)
    return header, rows


def stringify_rows(rows):
    return [
        tuple(str(v).lower() if isinstance(v, bool) else str(v) for v in row)
        for row in rows
    ]


def test_base_tables_are_rebuilt_and_reused_without_sources(
    spark, awkward_dir, tmp_path, caplog
):
    output_dir = str(tmp_path)
    missing_dir = f"{tmp_path}/no-sources"
    followups.followups_per_comment(spark, awkward_dir, output_dir)
    with caplog.at_level(logging.INFO, "reviewlens"):
        sizes_df = base_tables.base_tables_build(spark, missing_dir, output_dir)
        followups_df = followups.followups_per_comment(spark, missing_dir, output_dir)
    assert_equals_sql(sizes_df, awkward_dir, sql.load_statement("base_tables_build"))
    assert_equals_sql(
        followups_df, awkward_dir, sql.load_statement("followups_per_comment")
    )
    assert "'pr_reviews', 'n_rows': 120, 'n_columns': 6" in caplog.text
    assert "pct_filled" in caplog.text and "mean_followups" in caplog.text

    statements = ("agent_prs", "agent_comments", "java_python_prs")
    for (name, sheet_name), statement in zip(
        base_tables.SHEET_NAMES.items(), statements
    ):
        table_df = read_published(spark, f"{output_dir}/base_tables", name)
        assert_equals_sql(table_df, awkward_dir, sql.load_statement(statement))
        header, rows = read_published_csv(spark, tmp_path / "base_sheets", sheet_name)
        assert (header, len(rows)) == (table_df.columns, table_df.count())
        assert all(
            len(cell) <= 32_767 and "\x00" not in cell for row in rows for cell in row
        )


def test_build_fails_when_source_lacks_required_column(spark, tmp_path):
    write_tables(tmp_path)
    pq.write_table(
        pa.table({"id": [1], "agent": ["Devin"]}), tmp_path / "pull_request.parquet"
    )
    with pytest.raises(MissingColumnError, match="base_repo_id"):
        base_tables.base_tables_build(spark, str(tmp_path), f"{tmp_path}/out")


def test_studies_publish_side_outputs(spark, awkward_dir, tmp_path):
    prevalence.prevalence_study(spark, awkward_dir, str(tmp_path))
    outcomes.suggestion_outcomes(spark, awkward_dir, str(tmp_path))
    for bundle, name in (
        ("prevalence", "keyword_prevalence"),
        ("prevalence", "category_distribution"),
        ("prevalence", "human_bot_distribution"),
        ("prevalence", "agent_top_language_crosstab"),
        ("outcomes", "outcome_rates"),
    ):
        published_df = read_published(spark, f"{tmp_path}/{bundle}", name)
        assert_equals_sql(published_df, awkward_dir, sql.load_statement(name))


def test_report_bundle_is_sorted_and_replaces_previous_version(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    n_exported = reports.tagged_export_build(spark, awkward_dir, output_dir).count()
    export_sizes_df = reports.comment_report_bundle(
        spark, f"{output_dir}/tagged_export", output_dir
    )
    assert ("Commentaires", 2, n_exported) in collect_row_counts(export_sizes_df)

    write_csv(
        read_table(spark, awkward_dir, "tagged_comments"), f"{output_dir}/delivered"
    )
    sizes = reports.comment_report_bundle(spark, f"{output_dir}/delivered", output_dir)
    sizes = dict(sizes.select("report", "n_rows").collect())
    for name, build_report, sort_columns in (
        ("PRs", reports.report_prs, ["agent", "pr_id"]),
        ("Commentaires", reports.report_comments, ["agent", "pr_id", "id_inline"]),
        ("Resume", reports.report_summary, ["position"]),
        ("Agents", reports.report_agents, ["position"]),
        ("Analyse_P1", reports.report_indicators, ["position"]),
        ("Types_PR", reports.report_pr_types, ["position"]),
    ):
        expected_df = (
            build_report(spark, awkward_dir).orderBy(sort_columns).drop("position")
        )
        rows = stringify_rows(expected_df.collect())
        assert read_published_csv(spark, tmp_path / "reports", name) == (
            expected_df.columns,
            rows,
        )
        assert sizes[name] == len(rows)

    (_, *agents), rows = read_published_csv(spark, tmp_path / "reports", "Categories")
    unpivoted_rows = [
        (row[0], agent, int(n)) for row in rows for agent, n in zip(agents, row[1:])
    ]
    assert unpivoted_rows == sorted(
        collect_row_counts(reports.report_categories(spark, awkward_dir))
    )


def test_category_pivot_handles_high_agent_cardinality(spark):
    rows = [("Autre", f"agent {n:03d}", n) for n in range(300)]
    counts_df = create_df(
        spark, "refactoring_category string, agent string, n_comments long", rows
    )
    assert layouts.pivot_categories_by_agent(counts_df).collect() == [
        ("Autre", *range(300))
    ]


def test_scopes_in_same_directory_do_not_share_base_tables(spark, sample_dir, tmp_path):
    scopes = (Scope(agents=("Devin",)), Scope(), Scope(agents=("Devin",)))
    results = (
        followups.followups_per_comment(spark, sample_dir, str(tmp_path), s)
        for s in scopes
    )
    assert [df.count() for df in results] == [165, 557, 165]


def test_exported_column_widths_match_cell_lengths(spark, awkward_dir, tmp_path):
    write_csv(
        read_table(spark, awkward_dir, "tagged_comments"), f"{tmp_path}/delivered"
    )
    reports.comment_report_bundle(spark, f"{tmp_path}/delivered", str(tmp_path))
    base_tables.base_tables_build(spark, awkward_dir, str(tmp_path))
    all_expected = []
    for bundle_dir, n_sheets in (
        (tmp_path / "reports", 7),
        (tmp_path / "base_sheets", 3),
    ):
        _, published_widths = read_published_csv(spark, bundle_dir, "column_widths")
        expected = []
        for name in {row[0] for row in published_widths}:
            header, rows = read_published_csv(spark, bundle_dir, name)
            for position, (column, *cells) in enumerate(zip(header, *rows), start=1):
                max_length = max(map(len, cells))
                expected.append(
                    (
                        name,
                        position,
                        column,
                        max_length,
                        min(80, max(max_length, len(column)) + 2),
                    )
                )
        assert (
            sorted(published_widths) == sorted(stringify_rows(expected))
            and len({r[0] for r in expected}) == n_sheets
        )
        all_expected += expected
    assert collect_row_counts(
        reports.export_sheet_widths(spark, awkward_dir)
    ) == Counter(all_expected)


def test_exported_sample_can_be_scored_after_labelling(spark, awkward_dir, tmp_path):
    annotation_sample_export(spark, awkward_dir, str(tmp_path))
    export_dir = tmp_path / "annotation_sample"
    with pytest.raises(MissingColumnError, match="Consensus Final"):
        score_labelled_csv(spark, awkward_dir, str(export_dir))
    for path in export_dir.rglob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        with open(path, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [[*header, "Consensus Final"], *([*r, "OUI"] for r in rows)]
            )
    scores = score_labelled_csv(spark, awkward_dir, str(export_dir)).first()
    assert scores == ("comments", 100, 100, 50, 0, 50, 0, 1.0, 0.5, 2 / 3)

    (tmp_path / "prs.csv").write_text(
        "comments_with_keywords,Consensus Final\n2,NON\n,OUI\n0,oui\n"
    )
    scores = score_labelled_csv(
        spark, "no tables needed", f"{tmp_path}/prs.csv"
    ).first()
    assert scores == ("prs", 3, 2, 0, 1, 1, 0, 0.0, 0.0, 0.0)


def test_annotation_sample_export_is_balanced_and_reproducible(
    spark, awkward_dir, tmp_path
):
    sample = collect_row_counts(
        annotation_sample_export(spark, awkward_dir, str(tmp_path))
    )
    assert Counter(flag for _, flag, _ in sample.elements()) == {True: 50, False: 50}
    assert set(sample) <= set(
        query(awkward_dir, "SELECT comment_id, flagged, body FROM comments")
    )
    assert len(sample) == 100
    for name, expected_flag in (
        ("validation_positive", True),
        ("validation_negative", False),
    ):
        header, rows = read_published_csv(spark, tmp_path / "annotation_sample", name)
        assert header == ["comment_id", "body"]
        assert set(rows) == {
            (str(comment_id), body or "")
            for comment_id, flag, body in sample
            if flag == expected_flag
        }
    assert collect_row_counts(annotation_sample_export(spark, awkward_dir)) == sample
    assert (
        collect_row_counts(annotation_sample_export(spark, awkward_dir, seed=1))
        != sample
    )


def test_repeated_merges_keep_latest_documents(spark, awkward_dir, empty_dir, tmp_path):
    for data_dir in (awkward_dir, awkward_dir, empty_dir):
        merged_df = detections.detector_results_merge(spark, data_dir, str(tmp_path))
    assert_equals_sql(
        merged_df, awkward_dir, sql.load_statement("detector_results_merge")
    )
    results_dir = f"{tmp_path}/detector_results"
    results_table = KeyedTable(
        spark, results_dir, RESULT_SCHEMA, ["pr_id"], RESULT_PRECEDENCE
    )
    for row in results_table.read().collect():
        assert len(row.document.commits or []) == row.n_commits


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys, caplog):
    caplog.set_level(logging.INFO, "reviewlens")
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    main(
        [
            "run",
            "prevalence_by_agent",
            awkward_dir,
            f"--output={tmp_path}",
            "--agents",
            "Devin",
        ]
    )
    result_df = read_published(
        spark, f"{tmp_path}/results/prevalence_by_agent", "result"
    )
    assert [row.agent for row in result_df.collect()] == ["Devin"]
    assert "Devin" in capsys.readouterr().out
