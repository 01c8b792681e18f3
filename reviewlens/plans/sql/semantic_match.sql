WITH expected(label, type) AS (
    VALUES ('Extract*', 'Extract Method'), ('Extract*', 'Extract Class'),
           ('Inlin*', 'Inline Method'), ('Inlin*', 'Inline Variable'),
           ('Renam*', 'Rename Method'), ('Renam*', 'Rename Variable')
)
SELECT comment_id, pr_id,
       array_to_string([l FOR l IN labels IF l IN ('Extract*', 'Inlin*', 'Renam*')], ';')
           AS mapped_labels,
       coalesce(string_agg(DISTINCT type, ';' ORDER BY type) FILTER (type != ''), '')
           AS detected_types,
       coalesce(bool_or(list_contains(labels, label)), false) AS is_semantic_match
FROM matches JOIN suggestions USING (comment_id, pr_id) LEFT JOIN expected USING (type)
GROUP BY comment_id, pr_id, labels
