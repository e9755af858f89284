-- Week and quarter labels: two ISO dates joined by ' &ndash; '.
SELECT as_of,
       strftime(CAST(as_of - 7 AS DATE), '%Y-%m-%d') || ' &ndash; ' || strftime(as_of, '%Y-%m-%d') AS week_label,
       strftime(CAST(date_trunc('quarter', as_of) AS DATE), '%Y-%m-%d') || ' &ndash; ' ||
       strftime(CAST(date_trunc('quarter', as_of) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE), '%Y-%m-%d') AS quarter_label
FROM report_dates
