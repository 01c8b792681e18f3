SELECT c.id AS id_review_comment, pull_request_review_id, user_type, path,
       c.body AS body_review_comment, r.id AS id_review, pr_id, submitted_at, r.body AS body_review,
       p.id, number, repo_id, agent, merged, html_url
FROM pr_review_comments c
LEFT JOIN pr_reviews r ON r.id = c.pull_request_review_id
LEFT JOIN pull_request p ON p.id = r.pr_id
