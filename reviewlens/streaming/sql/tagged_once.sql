SELECT comment_id, pull_request_review_id, written_at AS created_at, flagged AS is_refactoring,
       matched_keywords, category
FROM distinct_comments
