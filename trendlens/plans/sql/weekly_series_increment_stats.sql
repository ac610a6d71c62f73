-- weekly_series_increment_stats: base CTEs from series_base.sql
WITH i AS (SELECT l.location, l.country, l.date, CASE WHEN n.location IS NULL THEN 0 ELSE n.value - l.value END AS inc
  FROM long l LEFT JOIN long n ON n.location = l.location AND n.date = l.date + 1)
SELECT isoyear(i.date) AS iso_year, week(i.date) AS week, r.continent, count(*) AS n, avg(inc) AS mean,
  stddev_pop(inc) AS stddev, min(inc) AS min, max(inc) AS max
FROM i LEFT JOIN resolved r ON r.country = i.country GROUP BY 1, 2, 3
