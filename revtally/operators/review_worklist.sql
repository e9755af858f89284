-- Versions waiting for a first review at each report date, by the latest known risk of their add-on.
WITH f AS (
  SELECT v.version_id, v.addon_id, v.version, v.channel, v.submitted_at, min(r.reviewed_at) AS first_at
  FROM addon_versions v
  LEFT JOIN reviews r ON r.addon_id = v.addon_id AND r.version = v.version AND r.reviewed_at >= v.submitted_at
  GROUP BY ALL
), w AS (
  SELECT d.as_of, f.* FROM report_dates d
  JOIN f ON f.submitted_at < CAST(d.as_of AS TIMESTAMP) AND (f.first_at IS NULL OR f.first_at >= CAST(d.as_of AS TIMESTAMP))
), k AS (
  SELECT a.as_of, a.addon_id, arg_max(r.risk, (r.reviewed_at, r.review_id)) AS last_risk
  FROM (SELECT DISTINCT as_of, addon_id FROM w) a
  JOIN reviews r ON r.addon_id = a.addon_id AND r.risk IS NOT NULL AND r.reviewed_at < CAST(a.as_of AS TIMESTAMP)
  GROUP BY ALL
)
SELECT w.as_of, row_number() OVER (PARTITION BY w.as_of ORDER BY k.last_risk DESC NULLS LAST, w.submitted_at, w.version_id) AS position,
       w.version_id, w.addon_id, w.version, w.channel, w.submitted_at, k.last_risk
FROM w LEFT JOIN k ON k.as_of = w.as_of AND k.addon_id = w.addon_id
