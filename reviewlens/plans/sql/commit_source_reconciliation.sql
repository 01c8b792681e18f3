WITH mentions AS (
    SELECT pr_id, sha, 'commits' AS source FROM pr_commits UNION ALL
    SELECT pr_id, commit_id, 'timeline' FROM commit_events UNION ALL
    SELECT pr_id, commit_id, 'dated' FROM commit_events WHERE parsed_at IS NOT NULL UNION ALL
    SELECT pr_id, sha, 'details' FROM pr_commit_details UNION ALL
    SELECT pr_id, unnest(document ->> '$.commits[*].sha1'), 'detector' FROM runs
)
SELECT pr_id, sha, 'commits' IN sources AS in_commits, 'timeline' IN sources AS in_timeline,
       'details' IN sources AS in_details, 'detector' IN sources AS in_detector,
       CASE WHEN NOT in_timeline THEN NULL WHEN 'dated' IN sources THEN 'own'
            WHEN pr_id IN (SELECT pr_id FROM timeline WHERE parsed_at IS NOT NULL) THEN 'borrowed'
            ELSE 'none' END AS dating
FROM (SELECT pr_id, sha, list(source) AS sources FROM mentions GROUP BY ALL)
WHERE pr_id IS NOT NULL AND sha != ''
