-- series_daily_increments: base CTEs from series_base.sql
SELECT l.location, l.date, CASE WHEN n.location IS NULL THEN 0 ELSE n.value - l.value END AS increment
FROM long l LEFT JOIN long n ON n.location = l.location AND n.date = l.date + 1
