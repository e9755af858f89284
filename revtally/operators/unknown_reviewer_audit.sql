-- Reviewer ids of the distinct reviews that are null or not in reviewers, with count and span.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at FROM reviews)
SELECT reviewer_id, count(*) AS reviews, min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
FROM r
WHERE reviewer_id IS NULL OR reviewer_id NOT IN (SELECT reviewer_id FROM reviewers)
GROUP BY reviewer_id
