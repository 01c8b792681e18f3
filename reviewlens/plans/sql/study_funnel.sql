SELECT agent, count(*) AS n_prs, count(*) FILTER (supported) AS n_java_python,
       count(*) FILTER (supported AND pr_id IN (SELECT pr_id FROM linked)) AS n_commented,
       count(*) FILTER (pr_id IN (SELECT pr_id FROM cohort)) AS n_flagged,
       count(*) FILTER (pr_id IN (SELECT pr_id FROM followups WHERE commit_id IS NOT NULL))
           AS n_followed,
       count(*) FILTER (pr_id IN (SELECT pr_id FROM matches)) AS n_confirmed
FROM (SELECT *, pr_id IN (SELECT pr_id FROM supported_prs) AS supported FROM agent_prs)
GROUP BY agent
