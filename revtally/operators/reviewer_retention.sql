-- Reviewers by the quarter of their first review, and how many of them reviewed in each later quarter.
WITH active AS (
  SELECT DISTINCT reviewer_id, CAST(date_trunc('quarter', reviewed_at) AS DATE) AS quarter_start
  FROM reviews WHERE reviewer_id IS NOT NULL
), cohorts AS (
  SELECT a.reviewer_id, min(a.quarter_start) AS cohort_start,
         CASE WHEN any_value(v.is_staff) THEN 'Staff' WHEN NOT any_value(v.is_staff) THEN 'Volunteers' ELSE 'Unknown' END AS reviewer_group
  FROM active a LEFT JOIN reviewers v USING (reviewer_id)
  GROUP BY a.reviewer_id
), quarters AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('quarter', min(reviewed_at)) FROM reviews),
    (SELECT date_trunc('quarter', max(reviewed_at)) FROM reviews), INTERVAL 3 MONTH)) AS DATE) AS quarter_start
)
SELECT c.cohort_start, c.reviewer_group, q.quarter_start, count(*) AS cohort_size, count(a.reviewer_id) AS active,
       CAST(count(a.reviewer_id) AS DOUBLE) / count(*) AS retention
FROM cohorts c
JOIN quarters q ON q.quarter_start >= c.cohort_start
LEFT JOIN active a ON a.reviewer_id = c.reviewer_id AND a.quarter_start = q.quarter_start
GROUP BY c.cohort_start, c.reviewer_group, q.quarter_start
