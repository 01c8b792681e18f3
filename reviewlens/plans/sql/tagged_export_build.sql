SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (SELECT pr_id, comment_id AS id_inline, agent, html_url, user_login AS user_inline,
             user_type AS user_type_inline, path, body AS body_inline, matched_keywords
      FROM linked)
