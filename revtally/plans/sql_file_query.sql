-- Per reviewer, distinct reviews and points in the quarter holding 2024-04-01.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, points FROM reviews)
SELECT r.reviewer_id, v.name, count(*) AS reviews, CAST(sum(r.points) AS BIGINT) AS points
FROM r LEFT JOIN reviewers v ON v.reviewer_id = r.reviewer_id
WHERE r.reviewer_id IS NOT NULL
  AND r.reviewed_at >= TIMESTAMP '2024-04-01 00:00:00' AND r.reviewed_at < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY r.reviewer_id, v.name
