SELECT label, count(actual) AS n_matched, count(*) FILTER (actual) AS n_true,
       count(*) FILTER (sole) AS n_sole, count(*) FILTER (sole AND actual) AS n_sole_true,
       coalesce(n_true / nullif(n_matched, 0), 0) AS "precision",
       coalesce(n_true / (SELECT nullif(count(*), 0) FROM judged WHERE actual), 0) AS recall
FROM lexicon
LEFT JOIN (SELECT unnest(labels) AS label, len(labels) = 1 AS sole, actual FROM judged)
    USING (label)
GROUP BY label
