SELECT count(*) AS total_comments, count(*) FILTER (flagged) AS refactoring_comments,
       100 * refactoring_comments / nullif(total_comments, 0) AS percentage
FROM comments
