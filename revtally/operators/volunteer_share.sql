-- Per report date, the volunteers' share of the week's distinct reviews and of their risk.
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk FROM reviews
), g AS (
  SELECT r.reviewed_at, r.risk, coalesce(v.is_staff = false, false) AS vol
  FROM r LEFT JOIN reviewers v USING (reviewer_id)
), c AS (
  SELECT d.as_of, count(*) AS n, count(*) FILTER (WHERE g.vol) AS nv,
         sum(g.risk) AS tr, sum(g.risk) FILTER (WHERE g.vol) AS vr
  FROM report_dates d
  JOIN g ON g.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND g.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  GROUP BY d.as_of
)
SELECT d.as_of, CAST(coalesce(c.n, 0) AS BIGINT) AS reviews, CAST(coalesce(c.nv, 0) AS BIGINT) AS volunteer_reviews,
       CASE WHEN c.n > 0 THEN CAST(c.nv AS DOUBLE) / c.n END AS review_share,
       CASE WHEN c.tr IS NOT NULL AND c.tr <> 0 THEN CAST(coalesce(c.vr, 0) AS DOUBLE) / CAST(c.tr AS DOUBLE) END AS risk_share
FROM report_dates d LEFT JOIN c USING (as_of)
