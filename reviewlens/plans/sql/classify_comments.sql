SELECT comment_id, pull_request_review_id, path, category FROM comments WHERE flagged
