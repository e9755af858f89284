-- Reviewers with 5 or more distinct reviews in [as_of - 7 days, as_of), with name, flag and sums.
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk, points FROM reviews
), w AS (
  SELECT d.as_of, r.reviewer_id, count(*) AS n, sum(r.risk) AS total, count(r.risk) AS scored, sum(r.points) AS pts
  FROM report_dates d
  JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  WHERE r.reviewer_id IS NOT NULL
  GROUP BY d.as_of, r.reviewer_id
  HAVING count(*) >= 5
)
SELECT w.as_of, w.reviewer_id, v.name, v.is_staff,
       CAST(w.total AS DOUBLE) AS total_risk,
       CASE WHEN w.scored > 0 THEN CAST(w.total AS DOUBLE) / w.scored END AS avg_risk,
       CAST(w.pts AS BIGINT) AS points, w.n AS addons_reviewed
FROM w LEFT JOIN reviewers v USING (reviewer_id)
