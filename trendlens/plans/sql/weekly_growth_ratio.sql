-- weekly_growth_ratio: base CTEs from series_base.sql
WITH w AS (SELECT location, isoyear(date) AS iso_year, week(date) AS week, arg_max(value, date) AS value,
    min(date_trunc('week', date)) AS monday FROM long GROUP BY 1, 2, 3)
SELECT w.location, w.iso_year, w.week, w.value, p.value AS prev_value,
  CASE WHEN p.value <> 0 THEN w.value / p.value END AS ratio
FROM w LEFT JOIN w p ON p.location = w.location AND p.monday = w.monday - INTERVAL 7 DAY
