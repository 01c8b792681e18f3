SELECT count(*) AS n_rated, count(*) FILTER (a AND b) AS both_yes,
       count(*) FILTER (a AND NOT b) AS only_a, count(*) FILTER (b AND NOT a) AS only_b,
       count(*) FILTER (NOT a AND NOT b) AS both_no,
       (both_yes + both_no) / nullif(n_rated, 0) AS observed,
       ((both_yes + only_a) * (both_yes + only_b) + (both_no + only_a) * (both_no + only_b))
           / nullif(n_rated * n_rated, 0) AS expected,
       (observed - expected) / nullif(1 - expected, 0) AS kappa
FROM (SELECT rater_a = 'OUI' AS a, rater_b = 'OUI' AS b FROM comment_annotations
      WHERE rater_a IN ('OUI', 'NON') AND rater_b IN ('OUI', 'NON'))
