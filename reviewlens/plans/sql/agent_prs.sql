SELECT * FROM pull_request WHERE id IN (SELECT pr_id FROM agent_prs)
