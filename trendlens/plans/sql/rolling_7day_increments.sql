-- rolling_7day_increments: base CTEs from feed_base.sql
SELECT file, report_date, CAST(count(*) OVER w AS INTEGER) AS days,
  avg(inc_total_cases) OVER w AS avg_new_cases, avg(inc_swabs) OVER w AS avg_new_swabs
FROM inc WINDOW w AS (PARTITION BY file ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
