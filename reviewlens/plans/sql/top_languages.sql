SELECT row_number() OVER (ORDER BY count(*) DESC, language NULLS LAST)::INT AS position, language,
       count(*) AS n_repos
FROM repository GROUP BY language QUALIFY position <= 10
