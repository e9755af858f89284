-- Mondays whose preceding seven days hold distinct reviews, with count and time span.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewed_at FROM reviews)
SELECT CAST(date_trunc('week', reviewed_at) AS DATE) + 7 AS as_of, count(*) AS reviews,
       min(reviewed_at) AS first_review_at, max(reviewed_at) AS last_review_at
FROM r GROUP BY 1
