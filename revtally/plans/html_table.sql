-- The weekly contributions table of every report date, rows escaped and in display order.
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk, points FROM reviews
), w AS (
  SELECT d.as_of, r.reviewer_id, count(*) AS n, CAST(sum(r.risk) * 100 AS BIGINT) AS cents,
         count(r.risk) AS sc, sum(r.points) AS pts
  FROM report_dates d
  JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
  WHERE r.reviewer_id IS NOT NULL
  GROUP BY d.as_of, r.reviewer_id HAVING count(*) >= 5
), cells AS (
  SELECT w.as_of, w.pts, w.reviewer_id,
         [coalesce(v.name, ''),
          CASE WHEN v.is_staff THEN 'Yes' WHEN NOT v.is_staff THEN 'No' ELSE '' END,
          coalesce(CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0'), ''),
          coalesce(CASE WHEN sc > 0 THEN CAST(((2 * cents + sc) // (2 * sc)) // 100 AS VARCHAR) || '.' ||
                   lpad(CAST(((2 * cents + sc) // (2 * sc)) % 100 AS VARCHAR), 2, '0') END, ''),
          coalesce(CAST(pts AS VARCHAR), ''), CAST(n AS VARCHAR)] AS c
  FROM w LEFT JOIN reviewers v USING (reviewer_id)
), lines AS (
  SELECT as_of, pts, reviewer_id,
         '<tr><td>' || array_to_string(list_transform(c, lambda x: replace(replace(replace(replace(x, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')), '</td><td>') || '</td></tr>' || chr(10) AS line
  FROM cells
), bodies AS (
  SELECT as_of, string_agg(line, '' ORDER BY pts DESC NULLS LAST, reviewer_id) AS body FROM lines GROUP BY as_of
)
SELECT d.as_of,
       '<table>' || chr(10) ||
       '<tr><th>Name</th><th>Staff</th><th>Total Risk</th><th>Average Risk</th><th>Points</th><th>Add-ons Reviewed</th></tr>' ||
       chr(10) || coalesce(b.body, '') || '</table>' || chr(10) AS html
FROM report_dates d LEFT JOIN bodies b USING (as_of)
