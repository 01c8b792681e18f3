SELECT comment_id, s.pr_id, agent, submitted_at, commit_id, committed_at,
       date_diff('second', submitted_at, committed_at) AS delay_seconds
FROM suggestions s
LEFT JOIN (SELECT * FROM followups WHERE commit_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY committed_at, seq) = 1)
    USING (comment_id)
