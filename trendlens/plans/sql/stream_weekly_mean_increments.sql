-- stream_weekly_mean_increments: base CTEs from feed_base.sql
SELECT file, isoyear(report_date) AS iso_year, week(report_date) AS week,
  avg(inc_recovered) AS mean_recovered, avg(inc_swabs) AS mean_swabs
FROM inc GROUP BY file, isoyear(report_date), week(report_date)
