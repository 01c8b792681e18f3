SELECT c.category AS first_match_category, l.category AS label_category,
       count(DISTINCT comment_id) AS n_comments, 100 * n_comments / max(in_category) AS pct
FROM (SELECT *, count(*) OVER (PARTITION BY category) AS in_category FROM distinct_comments) c
JOIN lexicon l ON list_contains(labels, label)
GROUP BY 1, 2
