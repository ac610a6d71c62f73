-- series_day_index: base CTEs from series_base.sql
SELECT location, date, value, CAST(date - min(date) OVER (PARTITION BY location) AS INTEGER) AS day_index FROM long
