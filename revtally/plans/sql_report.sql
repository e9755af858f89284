-- Two sections per report date: reviews by channel, and unlisted reviews by reviewer.
WITH week AS (
  SELECT DISTINCT d.as_of, r.review_id, r.channel, r.reviewer_id
  FROM report_dates d
  JOIN reviews r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
), lines AS (
  SELECT as_of, 1 AS section, channel AS label, count(*) AS n,
         row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, channel NULLS LAST) AS pos
  FROM week GROUP BY as_of, channel
  UNION ALL
  SELECT w.as_of, 2, v.name, count(*), row_number() OVER (PARTITION BY w.as_of ORDER BY count(*) DESC, w.reviewer_id)
  FROM week w JOIN reviewers v USING (reviewer_id)
  WHERE w.channel = 'unlisted'
  GROUP BY w.as_of, w.reviewer_id, v.name
), bodies AS (
  SELECT as_of, section, string_agg(
    '<tr><td>' || replace(replace(replace(replace(coalesce(label, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;') ||
    '</td><td>' || CAST(n AS VARCHAR) || '</td></tr>' || chr(10), '' ORDER BY pos) AS body
  FROM lines GROUP BY as_of, section
), titles(section, title, label) AS (
  VALUES (1, 'Channels', 'Channel'), (2, 'Unlisted Reviews', 'Name')
)
SELECT d.as_of, t.section,
       '<h3>' || t.title || '</h3><table>' || chr(10) || '<tr><th>' || t.label || '</th><th>Reviews</th></tr>' || chr(10) ||
       coalesce(b.body, '') || '</table>' || chr(10) AS html
FROM report_dates d CROSS JOIN titles t LEFT JOIN bodies b ON b.as_of = d.as_of AND b.section = t.section
