-- review_ids on more than one row, with the number of copies and whether the copies differ.
WITH variants AS (
  SELECT review_id, count(*) AS n FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id
)
SELECT r.review_id, count(*) AS copies, any_value(v.n) > 1 AS differing
FROM reviews r JOIN variants v USING (review_id)
GROUP BY r.review_id
HAVING count(*) > 1
