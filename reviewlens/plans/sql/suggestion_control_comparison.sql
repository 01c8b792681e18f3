WITH taken AS (
    SELECT * FROM distinct_linked
    WHERE path IS NOT NULL AND submitted_at IS NOT NULL
      AND pr_id IN (SELECT pr_id FROM supported_prs INTERSECT SELECT pr_id FROM latest_runs)
),
compared AS (
    SELECT *, comment_id IN (
        SELECT comment_id FROM taken JOIN commit_events USING (pr_id) JOIN refactorings USING (pr_id)
        WHERE filled_at > submitted_at AND sha = commit_id
          AND list_contains(left_files || right_files, path)) AS refactored
    FROM taken QUALIFY flagged = bool_or(flagged) OVER (PARTITION BY pr_id, path)
),
strata AS (
    SELECT agent, repo_id, count(*) FILTER (flagged) AS n, count(*) FILTER (NOT flagged) AS m,
           count(*) FILTER (flagged AND refactored) AS a,
           count(*) FILTER (NOT flagged AND refactored) AS c
    FROM compared GROUP BY ALL
)
SELECT agent, sum(n)::BIGINT AS n_suggestions, sum(m)::BIGINT AS n_controls,
       sum(a)::BIGINT AS n_suggestions_refactored, sum(c)::BIGINT AS n_controls_refactored,
       sum(a) * nullif(sum(m), 0) / nullif(sum(c) * sum(n), 0) AS risk_ratio,
       sum(a * m / (n + m)) / nullif(sum(c * n / (n + m)), 0) AS adjusted_risk_ratio
FROM strata GROUP BY agent
