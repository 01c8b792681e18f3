SELECT row_number() OVER (ORDER BY agent, pr_id) AS position, pr_id, agent, repo_full_name,
       pr_number, html_url, has_keyword_match, matched_keywords, categories, type_refactoring,
       comment_previews
FROM pr_report
