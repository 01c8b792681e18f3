SELECT agent, count(*) AS total_comments, count(*) FILTER (flagged) AS refactoring_comments,
       100 * refactoring_comments / total_comments AS percentage
FROM linked GROUP BY agent
