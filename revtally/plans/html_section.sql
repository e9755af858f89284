-- The quarterly section of every report date: heading with the quarter's dates, then the table.
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, points FROM reviews
), q AS (
  SELECT d.as_of, r.reviewer_id, count(*) AS n, sum(r.points) AS pts
  FROM report_dates d
  JOIN r ON r.reviewed_at >= CAST(date_trunc('quarter', d.as_of) AS TIMESTAMP)
        AND r.reviewed_at < CAST(date_trunc('quarter', d.as_of) + INTERVAL 3 MONTH AS TIMESTAMP)
  WHERE r.reviewer_id IS NOT NULL
  GROUP BY d.as_of, r.reviewer_id
), lines AS (
  SELECT q.as_of, q.pts, q.reviewer_id,
         '<tr><td>' || replace(replace(replace(replace(coalesce(v.name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;') ||
         '</td><td>' || coalesce(CAST(q.pts AS VARCHAR), '') || '</td><td>' || CAST(q.n AS VARCHAR) || '</td></tr>' || chr(10) AS line
  FROM q LEFT JOIN reviewers v USING (reviewer_id)
), bodies AS (
  SELECT as_of, string_agg(line, '' ORDER BY pts DESC NULLS LAST, reviewer_id) AS body FROM lines GROUP BY as_of
)
SELECT d.as_of,
       '<h3>Quarterly contributions (' || strftime(CAST(date_trunc('quarter', d.as_of) AS DATE), '%Y-%m-%d') || ' &ndash; ' ||
       strftime(CAST(date_trunc('quarter', d.as_of) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE), '%Y-%m-%d') || ')</h3>' ||
       '<table>' || chr(10) || '<tr><th>Name</th><th>Points</th><th>Add-ons Reviewed</th></tr>' || chr(10) ||
       coalesce(b.body, '') || '</table>' || chr(10) AS html
FROM report_dates d LEFT JOIN bodies b USING (as_of)
