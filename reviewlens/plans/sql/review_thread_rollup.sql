WITH RECURSIVE threads(comment_id, root_id, depth) AS (
    SELECT comment_id, comment_id, 0 FROM distinct_comments c
    WHERE NOT EXISTS (SELECT 1 FROM pr_review_comments
                      WHERE id = c.in_reply_to_id AND id < c.comment_id)
    UNION
    SELECT id, root_id, depth + 1
    FROM threads JOIN pr_review_comments ON in_reply_to_id = comment_id AND comment_id < id
)
SELECT root_id, count(*) AS n_comments, max(depth) AS max_depth,
       count(DISTINCT user_login) AS n_participants, count(*) FILTER (flagged) AS n_flagged,
       arg_min(flagged, depth) AS root_flagged
FROM threads JOIN distinct_comments USING (comment_id) GROUP BY root_id
