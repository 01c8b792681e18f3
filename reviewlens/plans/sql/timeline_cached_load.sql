SELECT load_number, origin, event, count(*) AS n_rows, count(DISTINCT pr_id) AS n_prs,
       count(created_at) AS n_time_texts, min(seq) AS min_seq, max(seq) AS max_seq
FROM pr_timeline, (VALUES (1, 'source'), (2, 'cache')) loads(load_number, origin)
GROUP BY ALL
