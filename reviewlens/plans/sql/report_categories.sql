SELECT c.category AS refactoring_category, a.agent,
       (SELECT count(DISTINCT row_id) FROM tagged_labels
        WHERE category = c.category AND agent = a.agent) AS n_comments
FROM (SELECT DISTINCT category FROM tagged_labels) c, (SELECT DISTINCT agent FROM tagged_labels) a
