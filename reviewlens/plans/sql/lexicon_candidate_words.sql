WITH missed AS (
    SELECT comment_id, body, actual
    FROM distinct_comments
    LEFT JOIN (SELECT comment_id, min(actual) AS actual FROM judged GROUP BY comment_id
               HAVING count(DISTINCT actual) = 1) USING (comment_id)
    WHERE NOT flagged
),
counts AS (
    SELECT word, count(*) FILTER (actual) AS n_yes, count(*) FILTER (NOT actual) AS n_no,
           count(*) AS n_unflagged
    FROM (SELECT DISTINCT comment_id, actual,
                 lower(unnest(regexp_extract_all(body, '[\pL\pN_]+'))) AS word FROM missed)
    GROUP BY word HAVING count(actual) >= 5
)
SELECT word, n_yes, n_no,
       ((n_yes + 0.5) / (y - n_yes + 0.5)) / ((n_no + 0.5) / (n - n_no + 0.5)) AS odds_ratio,
       n_unflagged
FROM counts, (SELECT count(*) FILTER (actual) AS y, count(*) FILTER (NOT actual) AS n FROM missed)
