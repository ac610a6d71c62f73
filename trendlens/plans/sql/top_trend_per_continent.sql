-- top_trend_per_continent: base CTEs from series_base.sql
WITH s AS (SELECT s.location, s.slope, r.continent FROM slopes s
  JOIN (SELECT DISTINCT location, country FROM long) l ON l.location = s.location LEFT JOIN resolved r ON r.country = l.country)
SELECT continent, CAST(row_number() OVER (PARTITION BY continent ORDER BY slope DESC, location) AS INTEGER) AS rank, location, slope
FROM s QUALIFY rank <= 10
