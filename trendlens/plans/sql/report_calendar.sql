-- report_calendar: base CTEs from feed_base.sql
SELECT DISTINCT report_date, CAST(report_date - INTERVAL 1 DAY AS DATE) AS previous_day, isoyear(report_date) AS iso_year, week(report_date) AS week FROM parsed
