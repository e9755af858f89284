-- The reviewer table after each reviewer's last change (by changed_at, then update_id).
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewer_id ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM reviewer_updates
  ) WHERE rn = 1
)
SELECT s.reviewer_id, s.name, s.email, s.is_staff, s.created_at
FROM reviewers s WHERE s.reviewer_id NOT IN (SELECT reviewer_id FROM last)
UNION ALL
SELECT l.reviewer_id, l.name, s.email, l.is_staff,
       CASE WHEN s.reviewer_id IS NOT NULL THEN s.created_at ELSE l.changed_at END AS created_at
FROM last l LEFT JOIN reviewers s ON s.reviewer_id = l.reviewer_id
WHERE l.op = 'upsert'
