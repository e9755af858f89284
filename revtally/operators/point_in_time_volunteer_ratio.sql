-- Volunteer ratio with each review's group from the reviewer version valid when it was reviewed.
WITH ch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewer_id, changed_at ORDER BY update_id DESC) AS rn FROM reviewer_updates
  ) WHERE rn = 1
), ev AS (
  SELECT reviewer_id, CAST(NULL AS TIMESTAMP) AS starts, 'upsert' AS op, is_staff FROM reviewers
  UNION ALL
  SELECT reviewer_id, changed_at, op, is_staff FROM ch
), ver AS (
  SELECT * FROM (
    SELECT *, lead(starts) OVER (PARTITION BY reviewer_id ORDER BY starts ASC NULLS FIRST) AS valid_to FROM ev
  ) WHERE op = 'upsert'
), r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk FROM reviews
), g AS (
  SELECT r.*, CASE WHEN ver.is_staff THEN 'Staff' WHEN NOT ver.is_staff THEN 'Volunteers' ELSE 'Unknown' END AS grp
  FROM r LEFT JOIN ver ON ver.reviewer_id = r.reviewer_id
       AND (ver.starts IS NULL OR r.reviewed_at >= ver.starts) AND (ver.valid_to IS NULL OR r.reviewed_at < ver.valid_to)
)
SELECT d.as_of, g.grp AS reviewer_group,
       CAST(sum(g.risk) AS DOUBLE) AS total_risk,
       CASE WHEN count(g.risk) > 0 THEN CAST(sum(g.risk) AS DOUBLE) / count(g.risk) END AS avg_risk,
       count(*) AS addons_reviewed
FROM report_dates d
JOIN g ON g.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND g.reviewed_at < CAST(d.as_of AS TIMESTAMP)
GROUP BY d.as_of, g.grp
