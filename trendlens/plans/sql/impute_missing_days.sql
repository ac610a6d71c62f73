-- impute_missing_days: base CTEs from feed_base.sql
WITH n AS (SELECT file, report_date, recovered, deaths, total_cases, swabs,
    lead(report_date) OVER w AS b, lead(recovered) OVER w AS br, lead(deaths) OVER w AS bd,
    lead(total_cases) OVER w AS bt, lead(swabs) OVER w AS bs
  FROM daily WINDOW w AS (PARTITION BY file ORDER BY report_date)),
g AS (SELECT n.*, CAST(unnest(generate_series(report_date + 1, b - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM n WHERE b - report_date > 1)
SELECT file, report_date, CAST(recovered AS DOUBLE) AS recovered, CAST(deaths AS DOUBLE) AS deaths,
  CAST(total_cases AS DOUBLE) AS total_cases, CAST(swabs AS DOUBLE) AS swabs, false AS imputed FROM daily
UNION ALL
SELECT file, d, recovered + (br - recovered) * (d - report_date) / (b - report_date),
  deaths + (bd - deaths) * (d - report_date) / (b - report_date),
  total_cases + (bt - total_cases) * (d - report_date) / (b - report_date),
  swabs + (bs - swabs) * (d - report_date) / (b - report_date), true FROM g
