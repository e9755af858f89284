-- Per reviewer, distinct reviews and points from the quarter's first day up to as_of (excluded).
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, points FROM reviews
), q AS (
  SELECT d.as_of, r.reviewer_id, count(*) AS n, sum(r.points) AS pts
  FROM report_dates d
  JOIN r ON r.reviewed_at >= CAST(date_trunc('quarter', d.as_of) AS TIMESTAMP)
        AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  WHERE r.reviewer_id IS NOT NULL
  GROUP BY d.as_of, r.reviewer_id
)
SELECT q.as_of, q.reviewer_id, v.name, CAST(q.pts AS BIGINT) AS points, q.n AS addons_reviewed
FROM q LEFT JOIN reviewers v USING (reviewer_id)
