WITH sets AS (
    SELECT comment_id, agent,
           list(DISTINCT commit_id ORDER BY commit_id) FILTER (filled_at > submitted_at) AS ahead,
           list(DISTINCT commit_id ORDER BY commit_id) FILTER (backfilled_at > submitted_at) AS back
    FROM suggestions
    LEFT JOIN (SELECT * FROM commit_events WHERE commit_id IS NOT NULL) USING (pr_id)
    GROUP BY ALL
)
SELECT agent, count(*) AS n_suggestions, count(ahead) AS n_followed_forward,
       count(back) AS n_followed_backward,
       count(ahead) FILTER (back IS NOT NULL) AS n_followed_both,
       count(*) FILTER (ahead IS DISTINCT FROM back) AS n_different
FROM sets GROUP BY agent
