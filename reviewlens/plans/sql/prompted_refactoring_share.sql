SELECT agent, type, count(*) AS n_findings, count(prompted) AS n_prompted,
       100 * n_prompted / n_findings AS pct_prompted
FROM (SELECT DISTINCT pr_id, sha, type FROM refactorings WHERE sha != '' AND type != '')
JOIN supported_prs USING (pr_id)
LEFT JOIN (SELECT DISTINCT pr_id, sha, type, true AS prompted FROM matches) USING (pr_id, sha, type)
GROUP BY agent, type
