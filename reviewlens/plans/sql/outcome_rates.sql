SELECT dimension, group_value, c.classification,
       count(*) FILTER (o.classification = c.classification) AS n_comments,
       100 * n_comments / count(*) AS pct
FROM (SELECT unnest(['all', 'agent', 'language']) AS dimension,
             unnest(['all', agent, language]) AS group_value, classification FROM outcomes) o,
     unnest(['Appliqué (confirmé)', 'Appliqué (non confirmé)', 'Non appliqué', 'PR abandonnée'])
         c(classification)
GROUP BY 1, 2, 3
