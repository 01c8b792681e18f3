WITH RECURSIVE links AS (
    SELECT DISTINCT a.pr_id AS a, b.pr_id AS b, sha FROM pr_commits a JOIN pr_commits b USING (sha)
),
reached(pr_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT pr_id, b FROM reached JOIN links ON a = other
)
SELECT r.pr_id, min(other) AS group_id, count(DISTINCT other) AS n_prs,
       count(DISTINCT sha) AS n_group_commits,
       (SELECT count(DISTINCT sha) FROM links WHERE a = r.pr_id AND a != b) AS n_shared_commits
FROM reached r JOIN pr_commits c ON c.pr_id = other GROUP BY r.pr_id
