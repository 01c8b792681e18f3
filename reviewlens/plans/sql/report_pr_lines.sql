SELECT pr_id, field, row_number() OVER (PARTITION BY pr_id, field ORDER BY place) AS line, value
FROM pr_values
