SELECT comment_id, texts[1] AS path, texts[2] AS body_comment, texts[3] AS body_review, pr_id,
       agent, merged, texts[4] AS title, texts[5] AS body_pr
FROM (SELECT c.id AS comment_id, pr_id, agent, merged,
             [left(regexp_replace(text, '[^\t\n\r\x20-\x{10FFFF}]', '', 'g'), 32767)
              FOR text IN [path, c.body, r.body, title, p.body]] AS texts
      FROM pr_review_comments c
      JOIN pr_reviews r ON r.id = c.pull_request_review_id
      JOIN pull_request p ON p.id = r.pr_id
      WHERE p.id IN (SELECT pr_id FROM agent_prs))
