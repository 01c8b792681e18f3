SELECT run_id, pr_id, finished_at, content FROM runs WHERE sha IS NULL AND NOT readable
