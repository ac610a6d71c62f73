-- weekly_positivity: base CTEs from feed_base.sql
SELECT file, isoyear(report_date) AS iso_year, week(report_date) AS week,
  sum(inc_total_cases) AS new_cases, sum(inc_swabs) AS new_swabs,
  CASE WHEN sum(inc_swabs) > 0 THEN sum(inc_total_cases) / sum(inc_swabs) END AS positivity
FROM inc GROUP BY 1, 2, 3
