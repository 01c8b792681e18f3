SELECT comment_id, flagged AS is_refactoring, matched_keywords FROM comments
