SELECT (SELECT count(*) FROM suggestions) AS n_suggestions, count(*) AS n_followed,
       avg(n) AS mean_followups
FROM (SELECT count(DISTINCT commit_id) AS n FROM followups GROUP BY comment_id)
