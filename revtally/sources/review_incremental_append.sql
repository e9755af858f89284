-- The review table after every arrival day: one row per review_id with its delivered values.
SELECT DISTINCT ON (review_id) * FROM reviews
