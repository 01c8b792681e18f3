SELECT seq, pr_id, event, commit_id, backfilled_at AS filled_at FROM timeline
