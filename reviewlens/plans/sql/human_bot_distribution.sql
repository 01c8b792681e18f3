SELECT coalesce(contains(user_login, '[bot]') OR contains(user_login, 'github-actions'), false)
           AS is_bot,
       declared_type, count(*) AS n_comments, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM comments GROUP BY 1, 2
