WITH lines(part, line, section, dimension, value) AS (
    SELECT 1, 1, 'Vue globale', 'PR uniques', count(*) FROM pr_report UNION ALL
    SELECT 1, 2, 'Vue globale', 'Commentaires', count(*) FROM comment_report UNION ALL
    SELECT 1, 3, 'Vue globale', 'Commentaires humains (%)',
           round_even(avg(is_human_comment::INT) * 100 * 10, 0) / 10 FROM comment_report UNION ALL
    SELECT 1, 4, 'Vue globale', 'Commentaires bots (%)',
           round_even(avg(is_bot_comment::INT) * 100 * 10, 0) / 10 FROM comment_report UNION ALL
    SELECT 1, 5, 'Vue globale', 'PR avec au moins un mot-cle (%)',
           round_even(avg(has_keyword_match::INT) * 100 * 10, 0) / 10 FROM pr_report UNION ALL
    SELECT 2, 4 * position + unnest([0, 1, 2, 3]), 'Par agent',
           agent || unnest([' - PR', ' - commentaires', ' - % humains', ' - moyenne comm./PR']),
           unnest([pr_count, total_comments, pct_human_comments, avg_comments_per_pr])
    FROM agent_report UNION ALL
    SELECT 3, row_number() OVER (ORDER BY count(DISTINCT row_id) DESC, category), 'Categories',
           category, count(DISTINCT row_id)
    FROM tagged_labels GROUP BY category
)
SELECT row_number() OVER (ORDER BY part, line)::INT AS position, section, dimension, value
FROM lines
