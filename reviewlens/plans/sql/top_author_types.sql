SELECT row_number() OVER (ORDER BY count(*) DESC, user_type NULLS LAST)::INT AS position, user_type,
       count(*) AS n_comments
FROM linked GROUP BY user_type QUALIFY position <= 20
