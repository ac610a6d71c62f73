-- case_death_lag: base CTEs from feed_base.sql
WITH national AS (SELECT country, report_date, CAST(sum(inc_total_cases) AS DOUBLE) AS cases, CAST(sum(inc_deaths) AS DOUBLE) AS deaths
  FROM inc GROUP BY country, report_date),
lags AS (SELECT c.country, CAST(d.report_date - c.report_date AS INTEGER) AS lag, count(*) AS pairs,
    CASE WHEN count(*) > 1 AND min(c.cases) < max(c.cases) AND min(d.deaths) < max(d.deaths) THEN corr(c.cases, d.deaths) END AS r
  FROM national c JOIN national d ON d.country = c.country AND d.report_date BETWEEN c.report_date AND c.report_date + 28
  GROUP BY 1, 2)
SELECT country, CASE WHEN r IS NOT NULL THEN lag END AS lag_days, r AS correlation, CASE WHEN r IS NOT NULL THEN pairs END AS pairs
FROM lags QUALIFY row_number() OVER (PARTITION BY country ORDER BY round(r, 12) DESC NULLS LAST, lag) = 1
