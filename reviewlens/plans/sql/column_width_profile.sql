SELECT column_name, position, max_length,
       least(greatest(max_length, length(column_name)) + 2, 80)::INT AS width
FROM (UNPIVOT (SELECT coalesce(max(length(COLUMNS(*))), 0)::INT FROM tagged_comments)
      ON COLUMNS(*) INTO NAME column_name VALUE max_length)
JOIN (SELECT column_name, row_number() OVER ()::INT AS position FROM (DESCRIBE tagged_comments))
    USING (column_name)
