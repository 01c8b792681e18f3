WITH later AS (
    SELECT DISTINCT comment_id, pr_id, path, commit_id AS sha
    FROM suggestions JOIN commit_events USING (pr_id)
    WHERE backfilled_at > submitted_at AND commit_id IS NOT NULL
)
SELECT comment_id, o.pr_id, o.agent, n_followups AS n_followups_forward,
       coalesce(n, 0) AS n_followups_backward, classification AS classification_forward,
       CASE WHEN n IS NULL THEN if(merged, 'Non appliqué', 'PR abandonnée')
            WHEN comment_id IN (SELECT comment_id FROM later JOIN refactorings USING (pr_id, sha)
                                WHERE list_contains(left_files || right_files, path))
                THEN 'Appliqué (confirmé)'
            WHEN comment_id IN (SELECT comment_id
                                FROM later JOIN pr_commit_details USING (pr_id, sha, path))
                THEN 'Appliqué (non confirmé)'
            ELSE 'Non appliqué' END AS classification_backward
FROM outcomes o JOIN suggestions USING (comment_id)
LEFT JOIN (SELECT comment_id, count(*) AS n FROM later GROUP BY ALL) USING (comment_id)
