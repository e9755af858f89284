-- Section rows of each report as published at the end of its date and as restated, where they differ.
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, reviewer_id, reviewed_at, logged_at, risk, points FROM reviews
), g AS (
  SELECT r.*, v.name, v.is_staff,
         CASE WHEN v.is_staff THEN 'Staff' WHEN NOT v.is_staff THEN 'Volunteers' ELSE 'Unknown' END AS grp,
         CASE WHEN r.risk IS NULL THEN 'Unscored' WHEN r.risk < 25 THEN 'Low' WHEN r.risk < 75 THEN 'Medium'
              WHEN r.risk < 150 THEN 'High' ELSE 'Highest' END AS cat
  FROM r LEFT JOIN reviewers v USING (reviewer_id)
), d AS (
  SELECT as_of, state FROM report_dates, (VALUES ('published'), ('restated')) s(state)
), seen AS (
  SELECT d.as_of, d.state, g.* FROM d
  JOIN g ON g.reviewed_at < CAST(d.as_of + 1 AS TIMESTAMP)
        AND g.reviewed_at >= least(CAST(d.as_of - 7 AS TIMESTAMP), CAST(date_trunc('quarter', d.as_of) AS TIMESTAMP))
        AND (d.state = 'restated' OR g.logged_at < CAST(d.as_of + 1 AS TIMESTAMP))
), wk AS (
  SELECT * FROM seen WHERE reviewed_at >= CAST(as_of - 7 AS TIMESTAMP) AND reviewed_at < CAST(as_of AS TIMESTAMP)
), figures AS (
  SELECT as_of, state, 1 AS section, CAST(reviewer_id AS VARCHAR) AS row_key, any_value(name) AS name, any_value(is_staff) AS is_staff,
         CAST(sum(risk) * 100 AS BIGINT) AS cents, count(risk) AS sc, sum(points) AS pts, count(*) AS n, 0 AS nv
  FROM wk WHERE reviewer_id IS NOT NULL GROUP BY as_of, state, reviewer_id HAVING count(*) >= 5
  UNION ALL
  SELECT as_of, state, 2, grp, grp, NULL, CAST(sum(risk) * 100 AS BIGINT), count(risk), NULL, count(*), 0 FROM wk GROUP BY as_of, state, grp
  UNION ALL
  SELECT d.as_of, d.state, 3, c.cat, c.cat, NULL, NULL, 0, NULL, count(wk.review_id), count(wk.review_id) FILTER (WHERE wk.grp = 'Volunteers')
  FROM d CROSS JOIN (VALUES ('Low'), ('Medium'), ('High'), ('Highest'), ('Unscored')) c(cat)
  LEFT JOIN wk ON wk.as_of = d.as_of AND wk.state = d.state AND wk.cat = c.cat
  GROUP BY d.as_of, d.state, c.cat
  UNION ALL
  SELECT as_of, state, 4, CAST(reviewer_id AS VARCHAR), any_value(name), NULL, NULL, 0, sum(points), count(*), 0
  FROM seen WHERE reviewer_id IS NOT NULL AND reviewed_at >= CAST(date_trunc('quarter', as_of) AS TIMESTAMP) GROUP BY as_of, state, reviewer_id
), texts AS (
  SELECT as_of, state, section, row_key, coalesce(name, '') AS name,
         CASE WHEN is_staff THEN 'Yes' WHEN NOT is_staff THEN 'No' ELSE '' END AS staff,
         coalesce(CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0'), '') AS total,
         coalesce(CASE WHEN sc > 0 THEN CAST(((2 * cents + sc) // (2 * sc)) // 100 AS VARCHAR) || '.' ||
                  lpad(CAST(((2 * cents + sc) // (2 * sc)) % 100 AS VARCHAR), 2, '0') END, '') AS mean,
         coalesce(CAST(pts AS VARCHAR), '') AS pts, CAST(n AS VARCHAR) AS n, CAST(nv AS VARCHAR) AS nv
  FROM figures
), rows AS (
  SELECT as_of, state, section, row_key,
         CASE section WHEN 1 THEN [name, staff, total, mean, pts, n] WHEN 2 THEN [name, total, mean, n]
                      WHEN 3 THEN [name, n, nv] ELSE [name, pts, n] END AS cells
  FROM texts
)
SELECT n.as_of, n.section, n.row_key, CASE WHEN o.cells IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.cells AS published_cells, n.cells AS restated_cells
FROM rows n LEFT JOIN rows o ON o.as_of = n.as_of AND o.section = n.section AND o.row_key = n.row_key AND o.state = 'published'
WHERE n.state = 'restated' AND o.cells IS DISTINCT FROM n.cells
