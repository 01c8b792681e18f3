SELECT c.id AS id_comment, pull_request_review_id, in_reply_to_id,
       c.user_login AS user_login_comment, user_type, path, c.body AS body_comment,
       c.created_at AS created_at_review,
       r.id AS id_review, pr_id, r.user_login AS user_login_review, r.state AS state_review,
       submitted_at, r.body AS body_review,
       p.* RENAME (state AS state_pr, created_at AS created_at_pr)
FROM pr_review_comments c
JOIN pr_reviews r ON r.id = c.pull_request_review_id
JOIN pull_request p ON p.id = r.pr_id
WHERE p.id IN (SELECT pr_id FROM agent_prs)
