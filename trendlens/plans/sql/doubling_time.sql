-- doubling_time: base CTEs from series_base.sql
WITH last AS (SELECT location, arg_max(date, date) AS last_date, arg_max(value, date) AS last_value FROM long GROUP BY location),
h AS (SELECT l.location, max(l.date) AS half_date FROM long l JOIN last t ON t.location = l.location
      WHERE l.date < t.last_date AND l.value <= t.last_value / 2 GROUP BY l.location)
SELECT t.location, t.last_date, t.last_value, h.half_date, CAST(t.last_date - h.half_date AS INTEGER) AS doubling_days
FROM last t LEFT JOIN h ON h.location = t.location WHERE t.last_value > 0
