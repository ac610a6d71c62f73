-- weekly_continent_stats_all: base CTEs from series_base.sql
SELECT isoyear(l.date) AS iso_year, week(l.date) AS week, r.continent, count(*) AS n, avg(l.value) AS mean,
  stddev_pop(l.value) AS stddev, min(l.value) AS min, max(l.value) AS max
FROM long l LEFT JOIN resolved r ON r.country = l.country GROUP BY 1, 2, 3
