-- reproduction_number: base CTEs from feed_base.sql
WITH n AS (SELECT file, report_date, total_cases, lead(report_date) OVER w AS b, lead(total_cases) OVER w AS bt
  FROM daily WINDOW w AS (PARTITION BY file ORDER BY report_date)),
new AS (SELECT file, CAST(unnest(generate_series(report_date + 1, b, INTERVAL 1 DAY)) AS DATE) AS d,
    CAST(bt - total_cases AS DOUBLE) / (b - report_date) AS cases FROM n WHERE b IS NOT NULL),
home AS (SELECT file, arg_max(country, report_date) AS country FROM daily GROUP BY file),
national AS (SELECT country, d, sum(cases) AS cases FROM new JOIN home USING (file) GROUP BY country, d),
days AS (SELECT country, min(d) AS first, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
  FROM national GROUP BY country),
sums AS (SELECT s.country, s.d, s.first,
    round(coalesce(sum(n.cases) FILTER (WHERE n.d > s.d - 7), 0), 9) AS cases_7d,
    round(coalesce(sum(n.cases) FILTER (WHERE n.d BETWEEN s.d - 10 AND s.d - 4), 0), 9) AS previous_7d
  FROM days s LEFT JOIN national n ON n.country = s.country AND n.d BETWEEN s.d - 10 AND s.d GROUP BY ALL)
SELECT country, d AS report_date, cases_7d, previous_7d, CASE WHEN previous_7d > 0 THEN cases_7d / previous_7d END AS r
FROM sums WHERE d >= first + 10
