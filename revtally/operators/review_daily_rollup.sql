-- Daily sums and counts of distinct reviews per reviewer and risk category.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk, points FROM reviews)
SELECT CAST(reviewed_at AS DATE) AS review_day, reviewer_id,
       CASE WHEN risk IS NULL THEN 'Unscored' WHEN risk < 25 THEN 'Low' WHEN risk < 75 THEN 'Medium'
            WHEN risk < 150 THEN 'High' ELSE 'Highest' END AS risk_category,
       count(*) AS reviews, CAST(sum(points) AS BIGINT) AS points,
       CAST(sum(risk) AS DECIMAL(22, 2)) AS risk_total, count(risk) AS risk_scored
FROM r GROUP BY ALL
