-- statistics_by_level: base CTEs from series_base.sql
WITH w AS (SELECT isoyear(l.date) AS iso_year, week(l.date) AS week, r.continent, r.country_code, l.location, l.value
  FROM long l LEFT JOIN resolved r ON r.country = l.country), s AS (
  SELECT 'world' AS level, iso_year, week, NULL AS continent, NULL AS country_code, NULL AS location, value FROM w
  UNION ALL SELECT 'continent', iso_year, week, continent, NULL, NULL, value FROM w
  UNION ALL SELECT 'country', iso_year, week, continent, country_code, NULL, value FROM w
  UNION ALL SELECT 'location', iso_year, week, continent, country_code, location, value FROM w)
SELECT level, iso_year, week, continent, country_code, location, count(*) AS n, avg(value) AS mean,
  stddev_pop(value) AS stddev, min(value) AS min, max(value) AS max
FROM s GROUP BY ALL
