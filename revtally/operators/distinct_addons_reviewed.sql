-- Per report date and reviewer: the week's distinct reviews and distinct add-ons.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, addon_id, reviewed_at FROM reviews)
SELECT d.as_of, r.reviewer_id, count(*) AS reviews, count(DISTINCT r.addon_id) AS distinct_addons
FROM report_dates d
JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
WHERE r.reviewer_id IS NOT NULL
GROUP BY d.as_of, r.reviewer_id
