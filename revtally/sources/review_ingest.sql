-- The clean review table: one row per review_id (no row of these tables is invalid) with its day.
SELECT DISTINCT ON (review_id) review_id, reviewer_id, addon_id, version, channel, action, reviewed_at, logged_at,
       risk, points, note, CAST(reviewed_at AS DATE) AS review_day
FROM reviews
