-- Every (report date, period kind, review) with the distinct review inside the week or quarter.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewed_at FROM reviews)
SELECT d.as_of, 'week' AS period, r.review_id
FROM report_dates d
JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
UNION ALL
SELECT d.as_of, 'quarter' AS period, r.review_id
FROM report_dates d
JOIN r ON r.reviewed_at >= CAST(date_trunc('quarter', d.as_of) AS TIMESTAMP)
      AND r.reviewed_at < CAST(date_trunc('quarter', d.as_of) + INTERVAL 3 MONTH AS TIMESTAMP)
