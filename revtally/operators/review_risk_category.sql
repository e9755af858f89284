-- Risk category and reviewer group of every distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, reviewer_id, risk FROM reviews)
SELECT r.review_id,
       CASE WHEN r.risk IS NULL THEN 'Unscored' WHEN r.risk < 25 THEN 'Low' WHEN r.risk < 75 THEN 'Medium'
            WHEN r.risk < 150 THEN 'High' ELSE 'Highest' END AS risk_category,
       CASE WHEN v.is_staff THEN 'Staff' WHEN NOT v.is_staff THEN 'Volunteers' ELSE 'Unknown' END AS reviewer_group
FROM r LEFT JOIN reviewers v USING (reviewer_id)
