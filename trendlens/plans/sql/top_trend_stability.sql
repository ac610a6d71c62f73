-- top_trend_stability: base CTEs from series_base.sql
WITH weekly AS (SELECT location, CAST(date_trunc('week', date) AS DATE) AS monday,
    CAST(count(*) * sum(CAST(date - DATE '2000-01-01' AS HUGEINT) * CAST(value AS HUGEINT))
      - sum(CAST(date - DATE '2000-01-01' AS HUGEINT)) * sum(CAST(value AS HUGEINT)) AS DOUBLE)
    / CAST(count(*) * sum(CAST(date - DATE '2000-01-01' AS HUGEINT) ** 2) - sum(CAST(date - DATE '2000-01-01' AS HUGEINT)) ** 2 AS DOUBLE) AS slope
  FROM long GROUP BY 1, 2 HAVING count(*) >= 2),
top AS (SELECT monday, location FROM weekly QUALIFY row_number() OVER (PARTITION BY monday ORDER BY slope DESC, location) <= 100),
sizes AS (SELECT monday, count(*) AS locations FROM top GROUP BY monday),
common AS (SELECT t.monday, count(*) AS overlap FROM top t JOIN top p ON p.location = t.location AND p.monday = t.monday - 7 GROUP BY t.monday)
SELECT isoyear(s.monday) AS iso_year, week(s.monday) AS week, s.locations, p.locations AS prev_locations, coalesce(c.overlap, 0) AS overlap
FROM sizes s JOIN sizes p ON p.monday = s.monday - 7 LEFT JOIN common c ON c.monday = s.monday
