WITH confirmed AS (
    SELECT DISTINCT comment_id, unnest(labels) AS label, type
    FROM matches JOIN suggestions USING (comment_id)
)
SELECT label, type, count(*) AS n_suggestions, n_confirmed, 100 * n_suggestions / n_confirmed AS pct
FROM confirmed
JOIN (SELECT label, count(DISTINCT comment_id) AS n_confirmed FROM confirmed GROUP BY label)
    USING (label)
WHERE type != '' GROUP BY label, type, n_confirmed
