SELECT count(*) AS n_requested,
       count(*) FILTER (pr_id IN (SELECT pr_id FROM results)) AS n_analysed,
       count(*) FILTER (pr_id NOT IN (SELECT pr_id FROM results)) AS n_pending,
       100 * avg((pr_id IN (SELECT pr_id FROM results))::INT) AS pct_analysed
FROM cohort
