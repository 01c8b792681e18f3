SELECT p.* RENAME (id AS id_pr), s.repo_id AS id_repo, language, full_name
FROM pull_request p JOIN supported_prs s ON s.pr_id = p.id
