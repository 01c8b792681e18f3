SELECT pr_id, comment_id, path AS comment_path,
       coalesce(string_agg(commit_id, ';' ORDER BY seq), '') AS followup_shas,
       count(commit_id) AS n_followups
FROM (SELECT pr_id, comment_id, path, commit_id, min(seq) AS seq FROM followups GROUP BY ALL)
GROUP BY ALL
