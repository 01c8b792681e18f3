SELECT count(*) AS n_annotated,
       count(*) FILTER (flagged AND actual) AS tp, count(*) FILTER (flagged AND NOT actual) AS fp,
       count(*) FILTER (NOT flagged AND actual) AS fn,
       count(*) FILTER (NOT flagged AND NOT actual) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM judged
