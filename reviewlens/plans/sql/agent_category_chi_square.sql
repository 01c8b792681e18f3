WITH kept AS (SELECT agent, category FROM distinct_linked WHERE flagged),
cells AS (
    SELECT (SELECT count(*) FROM kept WHERE agent = a.agent AND category = c.category) AS observed,
           a.n * c.n / (SELECT count(*) FROM kept) AS expected
    FROM (SELECT agent, count(*) AS n FROM kept GROUP BY agent) a,
         (SELECT category, count(*) AS n FROM kept GROUP BY category) c
),
sizes AS (
    SELECT count(*) AS n_comments, count(DISTINCT agent)::INT AS n_agents,
           count(DISTINCT category)::INT AS n_categories
    FROM kept
)
SELECT sizes.*,
       if(least(n_agents, n_categories) < 2, 0, (n_agents - 1) * (n_categories - 1)) AS dof,
       if(dof > 0, statistic, NULL) AS chi_square,
       sqrt(chi_square / (n_comments * (least(n_agents, n_categories) - 1))) AS cramers_v
FROM sizes, (SELECT sum(pow(observed - expected, 2) / expected) AS statistic FROM cells)
