WITH quarter_reviews AS (
  SELECT review_id, any_value(reviewer_id) AS reviewer_id, any_value(points) AS points
  FROM reviews
  WHERE reviewed_at >= CAST(trunc(:as_of, 'quarter') AS TIMESTAMP_NTZ)
    AND reviewed_at < CAST(add_months(trunc(:as_of, 'quarter'), 3) AS TIMESTAMP_NTZ)
  GROUP BY review_id
)
SELECT q.reviewer_id, v.name, count(*) AS reviews, sum(q.points) AS points
FROM quarter_reviews q LEFT JOIN reviewers v ON v.reviewer_id = q.reviewer_id
WHERE q.reviewer_id IS NOT NULL
GROUP BY q.reviewer_id, v.name
