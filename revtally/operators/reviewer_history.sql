-- Versions of each reviewer: the snapshot, then each counted upsert; deletes end a version.
WITH ch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewer_id, changed_at ORDER BY update_id DESC) AS rn FROM reviewer_updates
  ) WHERE rn = 1
), ev AS (
  SELECT reviewer_id, CAST(NULL AS TIMESTAMP) AS starts, 'upsert' AS op, name, is_staff FROM reviewers
  UNION ALL
  SELECT reviewer_id, changed_at, op, name, is_staff FROM ch
), v AS (
  SELECT *, lead(starts) OVER (PARTITION BY reviewer_id ORDER BY starts ASC NULLS FIRST) AS valid_to FROM ev
)
SELECT reviewer_id, starts AS valid_from, valid_to, name, is_staff, valid_to IS NULL AS is_current
FROM v WHERE op = 'upsert'
