-- weekly_mean_increments_by_country: base CTEs from feed_base.sql
WITH t AS (SELECT country, report_date, sum(recovered) AS r, sum(swabs) AS s FROM daily GROUP BY 1, 2),
x AS (SELECT t.country, t.report_date, CASE WHEN n.country IS NULL THEN 0 ELSE n.r - t.r END AS ir,
        CASE WHEN n.country IS NULL THEN 0 ELSE n.s - t.s END AS isw
      FROM t LEFT JOIN t n ON n.country = t.country AND n.report_date = t.report_date + 1)
SELECT country, isoyear(report_date) AS iso_year, week(report_date) AS week, avg(ir) AS mean_recovered, avg(isw) AS mean_swabs
FROM x GROUP BY 1, 2, 3
