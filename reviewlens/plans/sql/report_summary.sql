WITH lines(part, line, section, metric, value) AS (
    SELECT 1, 1, 'Global', 'Nombre de PR uniques', count(*) FROM pr_report UNION ALL
    SELECT 1, 2, 'Global', 'Nombre de commentaires', count(*) FROM comment_report UNION ALL
    SELECT 1, 3, 'Global', 'Commentaires avec mot-cle detecte', count(*)
    FROM comment_report WHERE strip(matched_keywords) != '' UNION ALL
    SELECT 2, 1, 'Auteurs', 'Commentaires humains', count(*)
    FROM comment_report WHERE is_human_comment UNION ALL
    SELECT 2, 2, 'Auteurs', 'Commentaires bots', count(*)
    FROM comment_report WHERE is_bot_comment UNION ALL
    SELECT 3, 2 * row_number() OVER (ORDER BY agent), 'Par agent', agent || ' - PR', pr_count
    FROM agent_report UNION ALL
    SELECT 3, 2 * row_number() OVER (ORDER BY agent) + 1, 'Par agent', agent || ' - commentaires',
           total_comments
    FROM agent_report UNION ALL
    SELECT 4, row_number() OVER (ORDER BY count(*) DESC, label) AS rank, 'Top mots-cles', label,
           count(*)
    FROM tagged_labels GROUP BY label QUALIFY rank <= 10
)
SELECT row_number() OVER (ORDER BY part, line)::INT AS position, section, metric, value FROM lines
