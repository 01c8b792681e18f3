WITH children(child_table, key, found, whole_row) AS (
    SELECT 'pr_review_comments', pull_request_review_id,
           pull_request_review_id IN (SELECT id FROM pr_reviews), to_json(t)
    FROM pr_review_comments t UNION ALL
    SELECT 'pull_request', repo_id, repo_id IN (SELECT id FROM repository), to_json(t)
    FROM pull_request t UNION ALL
    SELECT 'pr_reviews', pr_id, pr_id IN (SELECT id FROM pull_request), to_json(t)
    FROM pr_reviews t UNION ALL
    SELECT 'pr_timeline', pr_id, pr_id IN (SELECT id FROM pull_request), to_json(t)
    FROM pr_timeline t UNION ALL
    SELECT 'pr_commits', pr_id, pr_id IN (SELECT id FROM pull_request), to_json(t)
    FROM pr_commits t UNION ALL
    SELECT 'pr_commit_details', pr_id, pr_id IN (SELECT id FROM pull_request), to_json(t)
    FROM pr_commit_details t
)
SELECT child_table, count(whole_row) AS n_rows, count(whole_row) - count(key) AS n_null,
       count(key) FILTER (NOT found) AS n_orphan, count(key) FILTER (found) AS n_matched,
       count(DISTINCT key) FILTER (NOT found) AS n_orphan_keys,
       count(whole_row) - count(DISTINCT whole_row) AS n_repeats
FROM unnest(['pr_review_comments', 'pull_request', 'pr_reviews', 'pr_timeline', 'pr_commits',
             'pr_commit_details']) names(child_table)
LEFT JOIN children USING (child_table)
GROUP BY child_table
