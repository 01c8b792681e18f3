SELECT pr_id, run_id, n_commits, n_refactorings FROM latest_runs
