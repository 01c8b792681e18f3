WITH labels AS (
    SELECT comment_id, min(actual)::INT AS yes FROM judged
    GROUP BY comment_id HAVING count(DISTINCT actual) = 1
),
agents AS (
    SELECT agent, count(*) AS n_comments, avg(flagged::INT) AS s,
           count(yes) FILTER (flagged) AS n_a, avg(yes) FILTER (flagged) AS a,
           count(yes) FILTER (NOT flagged) AS n_b, avg(yes) FILTER (NOT flagged) AS b
    FROM distinct_linked LEFT JOIN labels USING (comment_id) GROUP BY agent
)
SELECT agent, n_comments, s AS flagged_share, n_a AS n_labelled_flagged,
       n_b AS n_labelled_unflagged, s * a + (1 - s) * b AS corrected_share,
       sqrt(s * s * a * (1 - a) / n_a + (1 - s) * (1 - s) * b * (1 - b) / n_b) AS std_error,
       if(corrected_share = 0, 0, s * a / corrected_share) AS corrected_recall
FROM agents
