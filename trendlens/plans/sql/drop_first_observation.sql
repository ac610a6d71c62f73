-- drop_first_observation: base CTEs from feed_base.sql
SELECT file, report_date, recovered, swabs FROM daily
QUALIFY report_date > min(report_date) OVER (PARTITION BY file)
