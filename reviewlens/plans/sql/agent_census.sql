SELECT *, row_number() OVER (ORDER BY agent)::INT AS name_position,
       if(is_known, row_number() OVER (PARTITION BY is_known ORDER BY n_prs DESC, agent), NULL)::INT
           AS volume_position
FROM (SELECT agent, count(*) AS n_prs, agent IN (SELECT agent FROM agent_prs) AS is_known
      FROM pull_request WHERE agent IS NOT NULL GROUP BY agent)
