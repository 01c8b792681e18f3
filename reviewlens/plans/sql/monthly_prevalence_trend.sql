WITH months AS (
    SELECT agent, date_trunc('month', submitted_at)::DATE AS month_start, count(*) AS n_comments,
           count(*) FILTER (flagged) AS n_flagged, 100 * n_flagged / n_comments AS pct
    FROM distinct_linked WHERE submitted_at IS NOT NULL GROUP BY 1, 2
)
SELECT *,
       (SELECT pct FROM months
        WHERE agent = m.agent AND month_start = m.month_start - INTERVAL 1 MONTH) AS previous_pct,
       (SELECT 100 * sum(n_flagged) / sum(n_comments) FROM months
        WHERE agent = m.agent AND month_start <= m.month_start) AS cumulative_pct
FROM months m
