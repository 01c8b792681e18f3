SELECT seq, pr_id, event, commit_id, parsed_at, filled_at FROM timeline
