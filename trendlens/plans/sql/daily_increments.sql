-- daily_increments: base CTEs from feed_base.sql
SELECT file, report_date, inc_recovered, inc_deaths, inc_total_cases, inc_swabs FROM inc
