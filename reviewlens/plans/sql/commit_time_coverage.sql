SELECT count(*) AS n_commits, count(parsed_at) AS n_dated, count(filled_at) AS n_filled,
       100 * n_filled / nullif(n_commits, 0) AS pct_filled
FROM commit_events
