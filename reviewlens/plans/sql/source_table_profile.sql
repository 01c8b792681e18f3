WITH described(table_name, n_rows, names) AS (
    SELECT 'repository', (SELECT count(*) FROM repository), list(column_name)
    FROM (DESCRIBE repository) UNION ALL
    SELECT 'pull_request', (SELECT count(*) FROM pull_request), list(column_name)
    FROM (DESCRIBE pull_request) UNION ALL
    SELECT 'pr_reviews', (SELECT count(*) FROM pr_reviews), list(column_name)
    FROM (DESCRIBE pr_reviews) UNION ALL
    SELECT 'pr_review_comments', (SELECT count(*) FROM pr_review_comments), list(column_name)
    FROM (DESCRIBE pr_review_comments) UNION ALL
    SELECT 'pr_timeline', (SELECT count(*) FROM pr_timeline), list(column_name)
    FROM (DESCRIBE pr_timeline) UNION ALL
    SELECT 'pr_commits', (SELECT count(*) FROM pr_commits), list(column_name)
    FROM (DESCRIBE pr_commits) UNION ALL
    SELECT 'pr_commit_details', (SELECT count(*) FROM pr_commit_details), list(column_name)
    FROM (DESCRIBE pr_commit_details)
)
SELECT table_name, n_rows, len(names)::INT AS n_columns,
       array_to_string(names, ',') AS column_names,
       array_to_string([n FOR n IN names IF n = 'id' OR ends_with(n, '_id')], ',') AS key_columns
FROM described
