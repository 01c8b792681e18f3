SELECT s.comment_id, s.pr_id, count(DISTINCT commit_id) AS n_followups
FROM suggestions s LEFT JOIN followups USING (comment_id) GROUP BY ALL
