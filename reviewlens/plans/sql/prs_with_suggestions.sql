SELECT pr_id AS id_pr, number, agent, merged, repo_id AS id_repo, language, full_name FROM cohort
