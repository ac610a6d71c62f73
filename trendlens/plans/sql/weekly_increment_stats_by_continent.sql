-- weekly_increment_stats_by_continent: base CTEs from feed_base.sql
SELECT iso_year, week, continent, count(*) AS n, avg(inc_total_cases) AS mean,
  stddev_pop(inc_total_cases) AS stddev, min(inc_total_cases) AS min, max(inc_total_cases) AS max
FROM inc_continent GROUP BY 1, 2, 3
