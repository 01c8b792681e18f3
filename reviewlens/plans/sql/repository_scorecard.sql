SELECT repo_id, full_name, language, n_prs, n_merged, n_agents, coalesce(n, 0) AS n_comments,
       coalesce(k, 0) AS n_flagged, coalesce(people, 0) AS n_reviewers, 100 * k / n AS pct_flagged,
       top_category
FROM repositories
JOIN (SELECT repo_id, count(*) AS n_prs, count(*) FILTER (merged) AS n_merged,
             count(DISTINCT agent) AS n_agents
      FROM agent_prs GROUP BY repo_id) USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n, count(*) FILTER (flagged) AS k,
                  count(DISTINCT user_login) AS people
           FROM distinct_linked GROUP BY repo_id) USING (repo_id)
LEFT JOIN (SELECT repo_id, category AS top_category FROM distinct_linked WHERE flagged
           GROUP BY repo_id, category
           QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY count(*) DESC, category) = 1)
    USING (repo_id)
