SELECT pr_id, count(*) AS n_events,
       count(DISTINCT commit_id) FILTER (event = 'committed') AS n_commits,
       max(seq) AS last_seq, arg_max(event, seq) AS last_event,
       arg_max(parsed_at, seq) FILTER (parsed_at IS NOT NULL) AS last_known_at,
       CASE WHEN bool_or(event = 'merged') THEN 'merged'
            WHEN bool_or(event = 'closed') THEN 'closed'
            ELSE 'open' END AS state
FROM timeline WHERE pr_id IS NOT NULL GROUP BY pr_id
