"""Small test cases with hand-computed expected results. All comments and logins are synthetic."""

import datetime
import json

import pytest

from reviewlens import Scope
from reviewlens.plans import followups, outcomes, prevalence, reports, validation
from reviewlens.session import temporary_settings
from reviewlens.sources.schemas import TAGGED_COLUMNS
from tests.support import get_physical_plan, collect_row_counts, write_tables


def at(hour):
    return f"2025-03-01T{hour:02d}:00:00Z"


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    refactoring = {
        "type": "Extract Method",
        "rightSideLocations": [{}, {"filePath": "a.py"}],
    }
    detector_output = {"commits": [{"sha1": "c3", "refactorings": [refactoring]}]}
    finished_at = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)
    return write_tables(
        tmp_path_factory.mktemp("example"),
        repository=table(
            "id full_name language", (1, "o/r", "Python"), (2, "o/s", "Go")
        ),
        pull_request=table(
            "id number repo_id agent merged",
            (1, 1, 1, "Devin", True),
            (2, 2, 1, "Devin", None),
            (3, 1, 2, "Quill", True),
        ),
        pr_reviews=table(
            "id pr_id submitted_at",
            (1, 1, at(10)),
            (2, 1, at(11)),
            (3, 2, at(9)),
            (4, 3, at(9)),
        ),
        pr_review_comments=table(
            "id pull_request_review_id path body",
            (1, 1, "a.py", "extract this"),
            (2, 1, "b.py", "rename this"),
            (3, 1, "c.py", "move this"),
            (4, 2, "a.py", "split this"),
            (5, 3, "a.py", "inline this"),
            (6, 1, None, "fix this"),
            (7, 1, "a.py", "tidy this"),
            (8, 4, "a.go", "tidy that"),
        ),
        pr_timeline=table(
            "seq pr_id event commit_id created_at",
            (1, 1, "committed", "c1", None),
            (2, 1, "reviewed", None, at(10)),
            (3, 1, "committed", "c2", "bad"),
            (4, 1, "commented", None, at(11)),
            (5, 1, "committed", "c3", None),
            (6, 2, "committed", "c4", None),
        ),
        pr_commit_details=table("pr_id sha path", (1, "c3", "b.py"), (1, "c2", "c.py")),
        detector_runs=table(
            "run_id pr_id finished_at content",
            (1, 1, finished_at, json.dumps(detector_output)),
        ),
        comment_annotations=table(
            "comment_id consensus_final",
            *[(1, "OUI"), (2, "OUI"), (6, "NON"), (7, "OUI"), (7, "OUI"), (8, "NON")],
            *[(3, "oui"), (4, None), (99, "OUI")],
        ),
        tagged_comments=table(
            " ".join(name for name in TAGGED_COLUMNS if name != "html_url"),
            ("9", "2", "Devin", "ann", "User", "a.py", "rename\n this", "Renam*"),
            ("9", "10", "Devin", "ci[bot]", " BOT ", "a.py", "move, fix", "Mov*; Fix*"),
            ("9", "3", "Devin", " ann ", "user", "", None, ""),
            ("10", "4", "Devin", "", "Organization", "b.py", "NA", ";"),
            ("7", "5", "Cursor", "bob", "User", "C.java", "x", "Split*;Extract*;Zzz"),
        ),
    )


def test_commit_inheriting_review_timestamp_is_not_a_followup(spark, example_dir):
    followups_df = followups.followups_per_comment(spark, example_dir)
    shas = dict(followups_df.select("comment_id", "followup_shas").collect())
    assert shas == {1: "c3", 2: "c3", 3: "c3"}
    assert followups.commit_time_coverage(spark, example_dir).first() == (4, 0, 3, 75.0)


def test_fill_rules_can_yield_equal_counts_but_different_commits(spark, example_dir):
    sensitivity_df = followups.fill_rule_sensitivity(spark, example_dir)
    assert sensitivity_df.collect() == [("Devin", 5, 3, 3, 3, 3)]


def test_classifies_all_four_outcomes(spark, example_dir):
    outcomes_df = outcomes.suggestion_outcomes(spark, example_dir)
    assert dict(outcomes_df.select("comment_id", "classification").collect()) == {
        1: "Appliqué (confirmé)",
        2: "Appliqué (non confirmé)",
        3: "Non appliqué",
        4: "Non appliqué",
        5: "PR abandonnée",
    }


def test_expected_types_are_configurable(spark, example_dir):
    default_df = outcomes.semantic_match(spark, example_dir)
    assert default_df.collect() == [(1, 1, "Extract*", "Extract Method", True)]
    custom_df = outcomes.semantic_match(
        spark, example_dir, expected_types={"Ext*": ["Move Class"]}
    )
    assert custom_df.collect() == [(1, 1, "Ext*", "Extract Method", False)]


def test_scope_is_configurable(spark, example_dir):
    scope = Scope(agents=("Quill",), languages=("Go",), labels=("Tid*",))
    prevalence_df = prevalence.prevalence_by_agent(spark, example_dir, scope)
    assert prevalence_df.collect() == [("Quill", 1, 1, 100)]
    assert followups.followup_summary(spark, example_dir, scope).first() == (1, 0, None)


def test_confusion_matrix(spark, example_dir):
    scores = validation.keyword_validation(spark, example_dir).first()
    assert scores == pytest.approx((6, 2, 1, 2, 1, 2 / 3, 1 / 2, 4 / 7))


def test_pr_report_orders_values_lexicographically_by_comment_id(spark, example_dir):
    prs = {row.pr_id: row for row in reports.report_prs(spark, example_dir).collect()}
    assert prs["9"].authors == "ci[bot]\nann"
    assert prs["9"].user_types == "BOT\nUser\nuser"
    assert (
        prs["9"].categories
        == "Organisation du code | Autre\nNommage / lisibilite\nAucune"
    )
    previews = ["[ci[bot]] a.py: move, fix", "[ann] a.py: rename this", "[ann] :"]
    assert prs["9"].comment_previews.split("\n") == previews
    assert (prs["9"].pct_human_comments, prs["9"].unique_authors) == (66.7, 2)
    assert (prs["10"].has_keyword_match, prs["10"].categories) == (True, "Aucune")


def test_report_order(spark, example_dir):
    pr_types_df = reports.report_pr_types(spark, example_dir).select(
        "position", "pr_id"
    )
    assert sorted(collect_row_counts(pr_types_df)) == [(1, "7"), (2, "10"), (3, "9")]
    agent_rows = collect_row_counts(reports.report_agents(spark, example_dir))
    assert ("Devin", 1, 2, 4, 2, 1, 3, 2.0, 50.0, 25.0) in agent_rows


def test_prevalence_query_prunes_columns_and_pushes_down_filters(spark, example_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(prevalence.prevalence_by_agent(spark, example_dir))
    assert "ReadSchema: struct<pull_request_review_id:bigint,body:string>" in plan
    assert "ReadSchema: struct<id:bigint,pr_id:bigint>" in plan
    assert "PushedFilters: [In(agent," in plan
    assert plan.count("RLIKE(") == 1
