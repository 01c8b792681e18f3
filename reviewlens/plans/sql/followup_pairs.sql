SELECT pr_id, comment_id, path AS comment_path, submitted_at, seq, commit_id,
       filled_at AS committed_at
FROM timed_comments JOIN commit_events USING (pr_id)
WHERE filled_at > submitted_at
