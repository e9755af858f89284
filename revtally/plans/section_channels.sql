-- Reviews of each report week by channel, most first.
WITH per_day AS (
  SELECT to_date(reviewed_at) AS review_day, channel, count(DISTINCT review_id) AS n
  FROM reviews
  WHERE reviewed_at >= (SELECT min(date_sub(as_of, 7)) FROM report_dates)
    AND reviewed_at < (SELECT max(as_of) FROM report_dates)
  GROUP BY ALL
), week_days AS (
  SELECT as_of, explode(sequence(date_sub(as_of, 7), date_sub(as_of, 1))) AS review_day FROM report_dates
)
SELECT as_of, channel, sum(n) AS total
FROM per_day JOIN week_days USING (review_day)
GROUP BY as_of, channel
ORDER BY as_of, total DESC, channel NULLS LAST
