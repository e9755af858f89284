-- Display rows of the four sections as text cells, numbered in display order per (as_of, section).
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, risk, points FROM reviews
), g AS (
  SELECT r.*, v.name, v.is_staff,
         CASE WHEN v.is_staff THEN 'Staff' WHEN NOT v.is_staff THEN 'Volunteers' ELSE 'Unknown' END AS grp,
         CASE WHEN r.risk IS NULL THEN 'Unscored' WHEN r.risk < 25 THEN 'Low' WHEN r.risk < 75 THEN 'Medium'
              WHEN r.risk < 150 THEN 'High' ELSE 'Highest' END AS cat
  FROM r LEFT JOIN reviewers v USING (reviewer_id)
), wk AS (
  SELECT d.as_of, g.* FROM report_dates d
  JOIN g ON g.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND g.reviewed_at < CAST(d.as_of AS TIMESTAMP)
), qt AS (
  SELECT d.as_of, g.* FROM report_dates d
  JOIN g ON g.reviewed_at >= CAST(date_trunc('quarter', d.as_of) AS TIMESTAMP)
        AND g.reviewed_at < CAST(date_trunc('quarter', d.as_of) + INTERVAL 3 MONTH AS TIMESTAMP)
), weekly AS (
  SELECT as_of, reviewer_id, any_value(name) AS name, any_value(is_staff) AS is_staff,
         CAST(sum(risk) * 100 AS BIGINT) AS cents, count(risk) AS sc, sum(points) AS pts, count(*) AS n
  FROM wk WHERE reviewer_id IS NOT NULL GROUP BY as_of, reviewer_id HAVING count(*) >= 5
), ratio AS (
  SELECT as_of, grp, CAST(sum(risk) * 100 AS BIGINT) AS cents, count(risk) AS sc, count(*) AS n FROM wk GROUP BY as_of, grp
), cats AS (
  SELECT * FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Highest'), (5, 'Unscored')) t(pos, cat)
), risk AS (
  SELECT d.as_of, cats.pos, cats.cat,
         (SELECT count(*) FROM wk WHERE wk.as_of = d.as_of AND wk.cat = cats.cat) AS n,
         (SELECT count(*) FROM wk WHERE wk.as_of = d.as_of AND wk.cat = cats.cat AND wk.grp = 'Volunteers') AS nv
  FROM report_dates d CROSS JOIN cats
), quarterly AS (
  SELECT as_of, reviewer_id, any_value(name) AS name, sum(points) AS pts, count(*) AS n
  FROM qt WHERE reviewer_id IS NOT NULL GROUP BY as_of, reviewer_id
)
SELECT as_of, 1 AS section,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY pts DESC NULLS LAST, reviewer_id) AS INTEGER) AS row_pos,
       [coalesce(name, ''),
        CASE WHEN is_staff THEN 'Yes' WHEN NOT is_staff THEN 'No' ELSE '' END,
        coalesce(CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0'), ''),
        coalesce(CASE WHEN sc > 0 THEN CAST(((2 * cents + sc) // (2 * sc)) // 100 AS VARCHAR) || '.' ||
                 lpad(CAST(((2 * cents + sc) // (2 * sc)) % 100 AS VARCHAR), 2, '0') END, ''),
        coalesce(CAST(pts AS VARCHAR), ''), CAST(n AS VARCHAR)] AS cells
FROM weekly
UNION ALL
SELECT as_of, 2, CAST(row_number() OVER (PARTITION BY as_of ORDER BY grp) AS INTEGER),
       [grp,
        coalesce(CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0'), ''),
        coalesce(CASE WHEN sc > 0 THEN CAST(((2 * cents + sc) // (2 * sc)) // 100 AS VARCHAR) || '.' ||
                 lpad(CAST(((2 * cents + sc) // (2 * sc)) % 100 AS VARCHAR), 2, '0') END, ''),
        CAST(n AS VARCHAR)]
FROM ratio
UNION ALL
SELECT as_of, 3, CAST(pos AS INTEGER), [cat, CAST(n AS VARCHAR), CAST(nv AS VARCHAR)] FROM risk
UNION ALL
SELECT as_of, 4, CAST(row_number() OVER (PARTITION BY as_of ORDER BY pts DESC NULLS LAST, reviewer_id) AS INTEGER),
       [coalesce(name, ''), coalesce(CAST(pts AS VARCHAR), ''), CAST(n AS VARCHAR)]
FROM quarterly
