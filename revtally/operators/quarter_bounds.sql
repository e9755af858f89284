-- Number, first and last day of the calendar quarter holding each report date.
SELECT as_of, CAST(quarter(as_of) AS INTEGER) AS quarter,
       CAST(date_trunc('quarter', as_of) AS DATE) AS quarter_start,
       CAST(date_trunc('quarter', as_of) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM report_dates
