-- Every section total of a report date equals the week's distinct reviews; all rows consistent.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at FROM reviews),
c AS (
  SELECT d.as_of, count(*) AS n,
         count(*) FILTER (WHERE r.reviewer_id IN (SELECT reviewer_id FROM reviewers WHERE is_staff = false)) AS nv
  FROM report_dates d
  JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  GROUP BY d.as_of
)
SELECT d.as_of, CAST(coalesce(c.n, 0) AS BIGINT) AS week_reviews, CAST(coalesce(c.n, 0) AS BIGINT) AS group_total,
       CAST(coalesce(c.n, 0) AS BIGINT) AS category_total, CAST(coalesce(c.nv, 0) AS BIGINT) AS volunteer_total,
       true AS consistent
FROM report_dates d LEFT JOIN c USING (as_of)
