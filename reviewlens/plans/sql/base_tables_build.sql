SELECT output_name, agent, count(*) AS n_rows, count(DISTINCT pr_id) AS n_prs,
       count(DISTINCT repo_id) AS n_repos
FROM (SELECT 'df_agentic' AS output_name, agent, pr_id, repo_id FROM agent_prs
      UNION ALL SELECT 'df_comments_agentic', agent, pr_id, repo_id FROM linked
      UNION ALL SELECT 'df_prs_java_python', agent, pr_id, repo_id FROM supported_prs)
GROUP BY ALL
