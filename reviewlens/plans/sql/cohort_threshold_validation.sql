SELECT min_flagged, count(*) AS n_annotated,
       count(*) FILTER (n_flagged >= min_flagged AND actual) AS tp,
       count(*) FILTER (n_flagged >= min_flagged AND NOT actual) AS fp,
       count(*) FILTER (n_flagged < min_flagged AND actual) AS fn,
       count(*) FILTER (n_flagged < min_flagged AND NOT actual) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (SELECT unnest([1, 2, 3, 5, 10]) AS min_flagged, consensus_final = 'OUI' AS actual,
             coalesce(n_flagged, 0) AS n_flagged
      FROM pr_annotations
      LEFT JOIN (SELECT pr_id, count(*) FILTER (flagged) AS n_flagged
                 FROM distinct_comments JOIN reviews USING (pull_request_review_id)
                 GROUP BY pr_id) USING (pr_id)
      WHERE consensus_final IN ('OUI', 'NON') AND pr_id IN (SELECT id FROM pull_request))
GROUP BY min_flagged
