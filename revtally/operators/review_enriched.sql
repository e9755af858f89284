-- One row per distinct review with reviewer and add-on details, group and risk category.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewed_at, reviewer_id, addon_id, risk, points FROM reviews)
SELECT r.review_id, r.reviewed_at, r.reviewer_id, v.name AS reviewer_name,
       CASE WHEN v.is_staff THEN 'Staff' WHEN NOT v.is_staff THEN 'Volunteers' ELSE 'Unknown' END AS reviewer_group,
       r.addon_id, a.name AS addon_name, a.addon_type, r.risk, r.points,
       CASE WHEN r.risk IS NULL THEN 'Unscored' WHEN r.risk < 25 THEN 'Low' WHEN r.risk < 75 THEN 'Medium'
            WHEN r.risk < 150 THEN 'High' ELSE 'Highest' END AS risk_category
FROM r LEFT JOIN reviewers v ON v.reviewer_id = r.reviewer_id LEFT JOIN addons a ON a.addon_id = r.addon_id
