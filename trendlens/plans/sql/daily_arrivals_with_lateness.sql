-- daily_arrivals_with_lateness: base CTEs from feed_base.sql
SELECT country, report_date,
  count(*) FILTER (WHERE received_at < CAST(report_date + 4 AS TIMESTAMP)) AS on_time,
  count(*) FILTER (WHERE received_at >= CAST(report_date + 4 AS TIMESTAMP)) AS late
FROM parsed GROUP BY 1, 2
