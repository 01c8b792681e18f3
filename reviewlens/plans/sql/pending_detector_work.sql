SELECT pr_id, number, full_name, count(run_id) AS n_failed_runs, max(finished_at) AS last_failed_at,
       row_number() OVER (ORDER BY pr_id) <= 5 AS in_trial
FROM cohort LEFT JOIN (SELECT * FROM runs WHERE sha IS NULL) USING (pr_id)
WHERE pr_id NOT IN (SELECT pr_id FROM results)
GROUP BY pr_id, number, full_name
