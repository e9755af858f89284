-- Per report date: the week's distinct reviews, those logged by the end of the date, and the late ones.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewed_at, logged_at, points FROM reviews),
c AS (
  SELECT d.as_of, count(*) AS wk,
         count(*) FILTER (WHERE r.logged_at < CAST(d.as_of + 1 AS TIMESTAMP)) AS seen,
         sum(r.points) FILTER (WHERE r.logged_at >= CAST(d.as_of + 1 AS TIMESTAMP)) AS lp
  FROM report_dates d
  JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  GROUP BY d.as_of
)
SELECT d.as_of, CAST(coalesce(c.wk, 0) AS BIGINT) AS week_reviews, CAST(coalesce(c.seen, 0) AS BIGINT) AS seen_reviews,
       CAST(coalesce(c.wk, 0) - coalesce(c.seen, 0) AS BIGINT) AS late_reviews,
       CAST(coalesce(c.lp, 0) AS BIGINT) AS late_points, coalesce(c.wk, 0) - coalesce(c.seen, 0) > 0 AS restate
FROM report_dates d LEFT JOIN c USING (as_of)
