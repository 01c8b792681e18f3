SELECT written_at::DATE AS comment_day, category, count(*) AS n_comments,
       count(*) FILTER (declared_type = 'bot') AS n_bot
FROM distinct_comments WHERE flagged AND written_at IS NOT NULL GROUP BY ALL
