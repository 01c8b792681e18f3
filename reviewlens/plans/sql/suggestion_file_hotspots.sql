SELECT repo_id, path, position, n_flagged, n_prs, count(sha) AS n_commits,
       coalesce(sum(lines), 0)::BIGINT AS lines_changed
FROM (SELECT repo_id, path, count(*) AS n_flagged, count(DISTINCT pr_id) AS n_prs,
             row_number() OVER (PARTITION BY repo_id ORDER BY count(*) DESC, path)::INT AS position
      FROM distinct_linked WHERE flagged AND path != '' AND repo_id IS NOT NULL
      GROUP BY repo_id, path QUALIFY position <= 3)
LEFT JOIN (SELECT repo_id, path, sha,
                  max(coalesce(additions, 0)::BIGINT + coalesce(deletions, 0)) AS lines
           FROM pr_commit_details JOIN agent_prs USING (pr_id) GROUP BY ALL) USING (repo_id, path)
GROUP BY ALL
