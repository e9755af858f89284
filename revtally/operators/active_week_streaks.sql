-- Per reviewer: Monday-ending weeks with 5+ distinct reviews, longest consecutive run and its last Monday.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at FROM reviews),
wk AS (
  SELECT reviewer_id, CAST(date_trunc('week', reviewed_at) AS DATE) + 7 AS m
  FROM r WHERE reviewer_id IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 5
), isl AS (
  SELECT reviewer_id, m, m - CAST(7 * row_number() OVER (PARTITION BY reviewer_id ORDER BY m) AS INTEGER) AS island FROM wk
), runs AS (
  SELECT reviewer_id, island, count(*) AS len, max(m) AS run_end FROM isl GROUP BY 1, 2
)
SELECT reviewer_id, CAST(sum(len) AS BIGINT) AS qualifying_weeks, CAST(max(len) AS BIGINT) AS longest_streak,
       first(run_end ORDER BY len DESC, run_end DESC) AS streak_end
FROM runs GROUP BY reviewer_id
