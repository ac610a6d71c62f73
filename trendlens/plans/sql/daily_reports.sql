-- daily_reports: base CTEs from feed_base.sql
SELECT * FROM daily
