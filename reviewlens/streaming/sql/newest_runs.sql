SELECT pr_id, n_runs, n_unreadable, run_id, finished_at, n_refactorings
FROM (SELECT pr_id, count(*) AS n_runs, count(*) FILTER (NOT readable) AS n_unreadable
      FROM runs WHERE sha IS NULL GROUP BY pr_id)
LEFT JOIN latest_runs USING (pr_id)
