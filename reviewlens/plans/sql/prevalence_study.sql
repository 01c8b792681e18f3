SELECT agent, c.category, count(*) FILTER (l.category = c.category) AS n_comments,
       count(*) AS total_comments, count(*) FILTER (flagged) AS refactoring_comments,
       100 * refactoring_comments / total_comments AS prevalence_pct,
       100 * n_comments / nullif(refactoring_comments, 0) AS category_pct
FROM linked l, categories c GROUP BY 1, 2
