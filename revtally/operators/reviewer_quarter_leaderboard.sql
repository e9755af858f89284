-- Per quarter and known reviewer: distinct reviews, points, rank by points and share of the quarter's points.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, points FROM reviews),
q AS (
  SELECT CAST(date_trunc('quarter', reviewed_at) AS DATE) AS quarter_start, reviewer_id,
         count(*) AS reviews, CAST(sum(points) AS BIGINT) AS points
  FROM r WHERE reviewer_id IS NOT NULL GROUP BY 1, 2
), t AS (SELECT quarter_start, sum(points) AS qp FROM q GROUP BY 1)
SELECT q.quarter_start, q.reviewer_id, v.name, v.is_staff, q.reviews, q.points,
       CAST(rank() OVER (PARTITION BY q.quarter_start ORDER BY q.points DESC NULLS LAST) AS INTEGER) AS points_rank,
       CASE WHEN t.qp > 0 THEN CAST(coalesce(q.points, 0) AS DOUBLE) / t.qp END AS points_share
FROM q JOIN t USING (quarter_start) LEFT JOIN reviewers v ON v.reviewer_id = q.reviewer_id
