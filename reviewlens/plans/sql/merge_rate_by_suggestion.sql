SELECT agent, feedback, count(*) AS n_prs, count(*) FILTER (merged) AS n_merged,
       100 * n_merged / n_prs AS pct_merged, count(*) FILTER (waited >= 0) AS n_timed,
       median(waited) FILTER (waited >= 0) / 3600 AS median_hours_open
FROM (SELECT agent, merged,
             epoch(instant(closed_at)) - epoch(instant(created_at)) AS waited,
             CASE WHEN pr_id IN (SELECT pr_id FROM linked WHERE flagged) THEN 'suggestion'
                  WHEN pr_id IN (SELECT pr_id FROM linked) THEN 'other_comments'
                  ELSE 'no_comments' END AS feedback
      FROM agent_prs)
GROUP BY agent, feedback
