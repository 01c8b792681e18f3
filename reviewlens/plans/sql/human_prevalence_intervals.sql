SELECT agent, n AS n_comments, k AS n_flagged, p AS share,
       if(k = 0, 0, (centre - margin) / (1 + z * z / n)) AS ci_low,
       if(k = n, 1, (centre + margin) / (1 + z * z / n)) AS ci_high
FROM (SELECT agent, count(*) AS n, count(*) FILTER (flagged) AS k, k / n AS p, 1.96::DOUBLE AS z,
             p + z * z / (2 * n) AS centre,
             z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
      FROM distinct_linked WHERE declared_type = 'human' GROUP BY agent)
