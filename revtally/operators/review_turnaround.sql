-- Per report date and channel: waits of the versions whose first review falls into the week.
WITH f AS (
  SELECT v.version_id, v.channel, v.submitted_at, min(r.reviewed_at) AS first_at
  FROM addon_versions v
  JOIN reviews r ON r.addon_id = v.addon_id AND r.version = v.version AND r.reviewed_at >= v.submitted_at
  GROUP BY ALL
), w AS (
  SELECT d.as_of, f.channel, epoch_us(f.first_at) - epoch_us(f.submitted_at) AS us
  FROM report_dates d JOIN f ON f.first_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND f.first_at < CAST(d.as_of AS TIMESTAMP)
)
SELECT as_of, channel, count(*) AS versions, CAST(sum(us) AS DOUBLE) / count(*) / 3600000000 AS avg_hours,
       quantile_disc(us, 0.5) / 3600000000 AS median_hours, quantile_disc(us, 0.9) / 3600000000 AS p90_hours
FROM w GROUP BY as_of, channel
