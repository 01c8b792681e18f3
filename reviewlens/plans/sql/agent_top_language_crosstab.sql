WITH located AS (
    SELECT agent, language FROM linked JOIN repositories USING (repo_id)
    WHERE flagged AND language IS NOT NULL
),
kept AS (
    SELECT language, row_number() OVER (ORDER BY count(*) DESC, language)::INT AS language_position
    FROM located GROUP BY language QUALIFY language_position <= 8
)
SELECT a.agent, k.language, language_position,
       (SELECT count(*) FROM located WHERE agent = a.agent AND language = k.language) AS n_comments
FROM kept k, (SELECT DISTINCT agent FROM located JOIN kept USING (language)) a
