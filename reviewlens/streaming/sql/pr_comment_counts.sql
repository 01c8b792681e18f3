SELECT pr_id, count(*) AS n_comments, count(*) FILTER (flagged) AS n_flagged,
       count(DISTINCT nullif(strip(user_login), '')) AS n_authors,
       count(DISTINCT nullif(strip(path), '')) AS n_files,
       max(written_at) AS last_comment_at
FROM distinct_comments JOIN reviews USING (pull_request_review_id)
GROUP BY pr_id
