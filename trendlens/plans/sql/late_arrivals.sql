-- late_arrivals: base CTEs from feed_base.sql
SELECT file, line_no, report_date, received_at, CAST(CAST(received_at AS DATE) - report_date AS INTEGER) AS delay_days
FROM parsed WHERE received_at >= CAST(report_date + 2 AS TIMESTAMP)
