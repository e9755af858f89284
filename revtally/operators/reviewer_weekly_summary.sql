-- Every active reviewer's week per report date with a points rank (ties share, nulls last).
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, points FROM reviews),
w AS (
  SELECT d.as_of, r.reviewer_id, count(*) AS reviews, CAST(sum(r.points) AS BIGINT) AS points
  FROM report_dates d
  JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  WHERE r.reviewer_id IS NOT NULL
  GROUP BY d.as_of, r.reviewer_id
)
SELECT as_of, reviewer_id, reviews, points, reviews >= 5 AS qualifies,
       CAST(rank() OVER (PARTITION BY as_of ORDER BY points DESC NULLS LAST) AS INTEGER) AS points_rank
FROM w
