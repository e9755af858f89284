-- Five rows per report date: the week's distinct reviews per risk category, all and volunteers.
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk FROM reviews
), g AS (
  SELECT r.reviewed_at,
         CASE WHEN r.risk IS NULL THEN 'Unscored' WHEN r.risk < 25 THEN 'Low' WHEN r.risk < 75 THEN 'Medium'
              WHEN r.risk < 150 THEN 'High' ELSE 'Highest' END AS cat,
         coalesce(v.is_staff = false, false) AS vol
  FROM r LEFT JOIN reviewers v USING (reviewer_id)
), cats AS (
  SELECT * FROM (VALUES ('Low'), ('Medium'), ('High'), ('Highest'), ('Unscored')) t(risk_category)
), c AS (
  SELECT d.as_of, g.cat, count(*) AS n, count(*) FILTER (WHERE g.vol) AS nv
  FROM report_dates d
  JOIN g ON g.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND g.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  GROUP BY d.as_of, g.cat
)
SELECT d.as_of, cats.risk_category,
       CAST(coalesce(c.n, 0) AS BIGINT) AS all_reviewers, CAST(coalesce(c.nv, 0) AS BIGINT) AS volunteers
FROM report_dates d CROSS JOIN cats
LEFT JOIN c ON c.as_of = d.as_of AND c.cat = cats.risk_category
