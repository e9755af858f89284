-- The week's distinct reviews per reviewer group (Staff, Volunteers, Unknown).
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk FROM reviews
), g AS (
  SELECT r.*, CASE WHEN v.is_staff THEN 'Staff' WHEN NOT v.is_staff THEN 'Volunteers' ELSE 'Unknown' END AS grp
  FROM r LEFT JOIN reviewers v USING (reviewer_id)
)
SELECT d.as_of, g.grp AS reviewer_group,
       CAST(sum(g.risk) AS DOUBLE) AS total_risk,
       CASE WHEN count(g.risk) > 0 THEN CAST(sum(g.risk) AS DOUBLE) / count(g.risk) END AS avg_risk,
       count(*) AS addons_reviewed
FROM report_dates d
JOIN g ON g.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND g.reviewed_at < CAST(d.as_of AS TIMESTAMP)
GROUP BY d.as_of, g.grp
