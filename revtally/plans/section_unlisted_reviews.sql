-- Listed reviewers' reviews of unlisted add-ons in each report week, most first.
WITH per_day AS (
  SELECT to_date(reviewed_at) AS review_day, reviewer_id, count(DISTINCT review_id) AS n
  FROM reviews
  WHERE channel = 'unlisted'
    AND reviewed_at >= (SELECT min(date_sub(as_of, 7)) FROM report_dates)
    AND reviewed_at < (SELECT max(as_of) FROM report_dates)
  GROUP BY ALL
), week_days AS (
  SELECT as_of, explode(sequence(date_sub(as_of, 7), date_sub(as_of, 1))) AS review_day FROM report_dates
), per_week AS (
  SELECT as_of, reviewer_id, sum(n) AS total
  FROM per_day JOIN week_days USING (review_day)
  GROUP BY as_of, reviewer_id
)
SELECT as_of, name, total
FROM per_week JOIN reviewers USING (reviewer_id)
ORDER BY as_of, total DESC, reviewer_id
