-- Per report date and channel: versions submitted before the date and not reviewed before it.
SELECT d.as_of, v.channel, count(*) AS waiting,
       count(*) FILTER (WHERE v.submitted_at < CAST(d.as_of - 7 AS TIMESTAMP)) AS waiting_over_week,
       min(v.submitted_at) AS oldest_submitted_at
FROM report_dates d
JOIN (
  SELECT v.version_id, v.channel, v.submitted_at, min(r.reviewed_at) AS first_at
  FROM addon_versions v
  LEFT JOIN reviews r ON r.addon_id = v.addon_id AND r.version = v.version AND r.reviewed_at >= v.submitted_at
  GROUP BY ALL
) v ON v.submitted_at < CAST(d.as_of AS TIMESTAMP) AND (v.first_at IS NULL OR v.first_at >= CAST(d.as_of AS TIMESTAMP))
GROUP BY d.as_of, v.channel
