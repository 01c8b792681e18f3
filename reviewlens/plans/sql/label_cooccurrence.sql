WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS n
    FROM (SELECT comment_id, unnest(labels) AS label FROM distinct_comments)
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(*) FROM distinct_comments) / (a.n * b.n) AS lift
FROM held a JOIN held b USING (comment_id)
WHERE a.label < b.label GROUP BY a.label, b.label, a.n, b.n
