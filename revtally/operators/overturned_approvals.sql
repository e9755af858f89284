-- Approvals whose next decision on the same add-on version is a rejection.
WITH d AS (
  SELECT DISTINCT ON (review_id) review_id, addon_id, version, reviewer_id, reviewed_at,
         lower(trim(action)) IN ('reject', 'reject_multiple', 'disable') AS rejects
  FROM reviews
  WHERE version IS NOT NULL
    AND lower(trim(action)) IN ('approve', 'auto_approve', 'confirm_auto_approved', 'reject', 'reject_multiple', 'disable')
)
SELECT a.review_id, a.addon_id, a.version, a.reviewer_id, a.reviewed_at,
       r.review_id AS rejection_id, r.reviewer_id AS rejected_by, r.reviewed_at AS rejected_at
FROM d a JOIN d r ON a.addon_id = r.addon_id AND a.version = r.version
WHERE NOT a.rejects AND r.rejects AND (a.reviewed_at, a.review_id) < (r.reviewed_at, r.review_id)
  AND NOT EXISTS (
    SELECT 1 FROM d b WHERE b.addon_id = a.addon_id AND b.version = a.version
      AND (b.reviewed_at, b.review_id) > (a.reviewed_at, a.review_id)
      AND (b.reviewed_at, b.review_id) < (r.reviewed_at, r.review_id))
