WITH RECURSIVE links AS (
    SELECT DISTINCT repo_id, unnest([path, previous_path]) AS a, unnest([previous_path, path]) AS b
    FROM pr_commit_details JOIN pull_request ON id = pr_id
    WHERE path != previous_path AND repo_id IS NOT NULL
),
reached(repo_id, path, other) AS (
    SELECT repo_id, a, a FROM links
    UNION
    SELECT r.repo_id, path, b FROM reached r JOIN links l ON l.repo_id = r.repo_id AND a = other
)
SELECT repo_id, path, min(other) AS lineage_path, count(*) AS n_paths,
       coalesce(sum(n), 0)::BIGINT AS n_flagged
FROM reached
LEFT JOIN (SELECT repo_id, path AS other, count(*) AS n
           FROM distinct_comments JOIN reviews USING (pull_request_review_id)
           JOIN pull_request ON id = pr_id WHERE flagged GROUP BY ALL) USING (repo_id, other)
GROUP BY repo_id, path
