-- The week of each report date: seven days before it, up to the date.
SELECT as_of, CAST(as_of - 7 AS DATE) AS week_start, as_of AS week_end FROM report_dates
