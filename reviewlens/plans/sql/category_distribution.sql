SELECT category, count(*) AS n_comments,
       row_number() OVER (ORDER BY count(*) DESC, category)::INT AS position
FROM comments WHERE flagged GROUP BY category
