-- weekly_mean_occupancy: base CTEs from feed_base.sql
WITH t AS (SELECT country, report_date, sum(total_hospitalized) AS h, sum(intensive_care) AS ic FROM daily GROUP BY 1, 2)
SELECT country, isoyear(report_date) AS iso_year, week(report_date) AS week, CAST(count(*) AS INTEGER) AS days,
  avg(h) AS mean_hospitalized, avg(ic) AS mean_intensive_care FROM t GROUP BY 1, 2, 3
