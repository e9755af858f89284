-- add-on ids of the distinct reviews missing from addons, with counts and span.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, addon_id, reviewer_id, reviewed_at FROM reviews)
SELECT addon_id, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
       min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
FROM r
WHERE addon_id NOT IN (SELECT addon_id FROM addons)
GROUP BY addon_id
