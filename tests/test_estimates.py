"""Tests for sketches, bootstrap estimates and models against exact results or held-out labels."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from reviewlens.plans import (
    cohorts,
    followups,
    inference,
    lexicon,
    models,
    profiles,
    sql,
)
from reviewlens.sources.bundles import read_published
from reviewlens.vocabulary import AGENTS, LABELS, LANGUAGES
from tests.support import query, read_records, collect_row_counts, write_tables

QUERIES_WITH_EXTRA_INPUTS = {
    "comment_report_bundle",
    "detect_prs",
    "detect_commits",
    "outcomes_from_detector_folder",
    "score_labelled_csv",
}


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def roc_auc(rows):
    positive, negative = (
        np.array([r.score for r in rows if r.actual is v]) for v in (True, False)
    )
    return np.mean(np.sign(positive[:, None] - negative) + 1) / 2


def test_approx_review_reach_is_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT coalesce(agent, 'all'), coalesce(month, 'all'), count(*),
                  count(DISTINCT user_login), count(DISTINCT repo_id || '/' || path),
                  count(DISTINCT pr_id)
           FROM (SELECT *, strftime(submitted_at, '%Y-%m') AS month FROM linked)
           WHERE flagged AND month IS NOT NULL GROUP BY ROLLUP (agent, month)""",
    )
    estimated = sorted(collect_row_counts(cohorts.approx_review_reach(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in sorted(exact)]
    for estimated_row, exact_row in zip(estimated, sorted(exact)):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_delay_quantiles_have_bounded_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for row in followups.first_followup_delay(spark, data_dir).dropna().collect():
        delays[row.agent].append(row.delay_seconds)
    estimated = followups.approx_followup_delay_quantiles(spark, data_dir).collect()
    assert {row.agent: row.n_delays for row in estimated} == {
        a: len(d) for a, d in delays.items()
    }
    for agent, _, *quantiles in estimated:
        agent_delays = np.array(delays[agent])
        for level, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in agent_delays
            assert (
                np.mean(agent_delays < value) - 0.005
                <= level
                <= np.mean(agent_delays <= value) + 0.005
            )


def test_frequent_trigger_words_are_within_error_bounds(spark, data_dir):
    stems = tuple(
        label[:-1].lower() for label in LABELS if label[-1] == "*" and " " not in label
    )
    words = query(
        data_dir,
        r"SELECT lower(unnest(regexp_extract_all(body, '[\pL\pN_]+'))) FROM pr_review_comments",
    )
    exact = Counter(
        word for (word,) in words if word.startswith(stems) or word == "cleanup"
    )
    n = exact.total()
    estimated = dict(lexicon.approx_frequent_trigger_words(spark, data_dir).collect())
    assert {word for word in exact if exact[word] >= 0.005 * n} <= set(estimated)
    for word, count in estimated.items():
        assert exact[word] >= 0.004 * n and abs(count - exact[word]) <= 0.001 * n


def test_bootstrap_matches_clustered_standard_error_and_is_deterministic(
    spark, large_dir
):
    prs = query(
        large_dir,
        """SELECT agent, count(*), count(*) FILTER (flagged)
           FROM distinct_linked GROUP BY agent, pr_id""",
    )
    estimated = collect_row_counts(
        inference.bootstrap_prevalence_error(spark, large_dir)
    )
    assert len(estimated) == len(AGENTS)
    for agent, n_prs, prevalence, std_error, ci_low, ci_high in estimated:
        n, flagged = np.array([pr[1:] for pr in prs if pr[0] == agent]).T
        clustered_se = math.sqrt(np.sum((flagged - prevalence * n) ** 2)) / n.sum()
        assert (n_prs, prevalence) == (len(n), flagged.sum() / n.sum())
        assert std_error == pytest.approx(clustered_se, rel=0.2)
        normal_ci = (prevalence - 1.96 * clustered_se, prevalence + 1.96 * clustered_se)
        assert (ci_low, ci_high) == pytest.approx(normal_ci, abs=0.75 * clustered_se)
    assert (
        collect_row_counts(inference.bootstrap_prevalence_error(spark, large_dir))
        == estimated
    )


def test_logistic_regression_converges_to_optimum(spark, data_dir):
    comments = query(
        data_dir,
        """SELECT flagged, ['intercept', agent, declared_type, language]
           FROM distinct_linked LEFT JOIN repositories USING (repo_id)""",
    )
    terms, counts, odds_ratios = zip(
        *inference.agent_effect_regression(spark, data_dir).collect()
    )
    assert terms == ("intercept", *AGENTS[1:], "bot", *LANGUAGES)
    design_matrix = np.array(
        [[term in features for term in terms] for _, features in comments], dtype=float
    )
    labels = np.array([flagged for flagged, _ in comments])
    weights = np.log(odds_ratios)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
        + weights
    )
    assert tuple(design_matrix.sum(axis=0)) == counts
    assert np.abs(gradient).max() < 1e-7


def test_classifier_outperforms_keyword_baseline_on_held_out_comments(
    spark, large_dir, tmp_path
):
    scored = models.learned_suggestion_classifier(
        spark, large_dir, str(tmp_path)
    ).collect()
    expected = query(
        large_dir,
        """SELECT comment_id, if(count(DISTINCT actual) = 1, min(actual), NULL)
           FROM distinct_comments LEFT JOIN judged USING (comment_id) GROUP BY comment_id""",
    )
    assert Counter((row.comment_id, row.actual) for row in scored) == Counter(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert roc_auc([row for row in scored if row.split == "test"]) >= 0.75
    metrics_df = read_published(
        spark, f"{tmp_path}/suggestion_classifier", "held_out_metrics"
    )
    f1 = dict(metrics_df.select("method", "f1").collect())
    assert f1["model"] > f1["keywords"]


def test_held_out_labels_never_affect_scores(spark, awkward_dir, tmp_path):
    comments = read_records(awkward_dir, "pr_review_comments")
    annotations = [
        {**row, "consensus_final": "OUI"} if row["comment_id"] % 5 == 0 else row
        for row in read_records(awkward_dir, "comment_annotations")
    ]
    write_tables(tmp_path, pr_review_comments=comments, comment_annotations=annotations)
    runs = (
        models.learned_suggestion_classifier(spark, str(d))
        for d in (awkward_dir, tmp_path)
    )
    original_scores, relabelled_scores = (
        dict(run.select("comment_id", "score").collect()) for run in runs
    )
    assert original_scores == relabelled_scores
    scored_bodies = {
        (row["body"] or "", original_scores[row["id"]]) for row in comments
    }
    assert len(scored_bodies) == len({body for body, _ in scored_bodies})


def test_forecast_is_calibrated_and_ranks_held_out_prs(spark, large_dir):
    scored = models.learned_application_forecast(spark, large_dir).collect()
    expected = query(
        large_dir,
        """SELECT comment_id, pr_id,
                  if(run_id IS NULL, 'unlabelled', if(pr_id % 5 = 0, 'test', 'train')),
                  if(run_id IS NULL, NULL, comment_id IN (SELECT comment_id FROM matches))
           FROM suggestions LEFT JOIN latest_runs USING (pr_id)""",
    )
    assert Counter(row[:4] for row in scored) == Counter(expected)
    errors = [row.score - row.actual for row in scored if row.split == "train"]
    assert abs(np.mean(errors)) <= 0.02
    assert roc_auc([row for row in scored if row.split == "test"]) >= 0.7


def test_priority_queue_orders_pending_prs_by_score(spark, awkward_dir):
    expected = Counter()
    for row in models.learned_application_forecast(spark, awkward_dir).collect():
        expected[row.pr_id] += row.score
    pending = query(
        awkward_dir, "SELECT pr_id FROM cohort EXCEPT SELECT pr_id FROM results"
    )
    ranked = sorted((-round(expected[pr_id], 6), pr_id) for (pr_id,) in pending)
    queue = (
        models.detector_priority_queue(spark, awkward_dir).orderBy("position").collect()
    )
    assert [(-row.expected_confirmed, row.pr_id) for row in queue] == ranked != []


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    # Synthetic comments: three topics, one categorised comment and one unflagged comment.
    topic_sizes = {
        "add a missing unit test": 30,
        "fix the spelling typo": 20,
        "improve error text": 10,
    }
    bodies = [
        f"{text} `x{n}` {'ab'[n % 2]}"
        for text, size in topic_sizes.items()
        for n in range(size)
    ]
    comments = [
        {"id": i, "body": body} for i, body in enumerate([*bodies, "rename it", None])
    ]
    data_dir = write_tables(tmp_path, pr_review_comments=comments + comments[:5])
    topics_df = models.uncategorized_comment_topics(
        spark, data_dir, n_topics=3, n_terms=3
    )
    for row, (text, size) in zip(
        topics_df.orderBy("topic").collect(), topic_sizes.items(), strict=True
    ):
        assert (row.n_comments, row.pct) == (size, pytest.approx(100 * size / 60))
        assert set(row.top_terms.replace(";", " ").split(" ")) <= set(text.split())
        assert bodies[row.example_comment_id].startswith(text)


def test_topics_cover_every_uncategorized_comment(spark, data_dir):
    topics = models.uncategorized_comment_topics(spark, data_dir).collect()
    [(n,)] = query(
        data_dir, "SELECT count(*) FROM distinct_comments WHERE category = 'Autre'"
    )
    assert sum(row.n_comments for row in topics) == n


def test_preview_returns_first_rows_of_each_table(spark, awkward_dir):
    previews = (
        profiles.source_table_preview(spark, awkward_dir).orderBy("position").collect()
    )
    assert Counter(row.table_name for row in previews) == dict.fromkeys(
        profiles.SOURCE_TABLES, 3
    )
    actual = [
        json.loads(row.record) for row in previews if row.table_name == "pr_timeline"
    ]
    assert (
        actual
        == sorted(read_records(awkward_dir, "pr_timeline"), key=lambda row: row["seq"])[
            :3
        ]
    )
