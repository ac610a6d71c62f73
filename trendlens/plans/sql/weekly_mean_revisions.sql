-- weekly_mean_revisions: base CTEs from feed_base.sql
WITH weeks AS (SELECT DISTINCT file, CAST(date_trunc('week', report_date) AS DATE) AS monday FROM daily),
early AS (SELECT w.file, w.monday, p.report_date, p.recovered, p.swabs
  FROM weeks w JOIN parsed p ON p.file = w.file AND p.report_date BETWEEN w.monday AND w.monday + 7
    AND p.received_at < CAST(w.monday + 8 AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY w.file, w.monday, p.report_date ORDER BY p.line_no DESC) = 1),
first AS (SELECT d.file, d.monday, avg(coalesce(n.recovered - d.recovered, 0)) AS recovered, avg(coalesce(n.swabs - d.swabs, 0)) AS swabs
  FROM early d LEFT JOIN early n ON n.file = d.file AND n.monday = d.monday AND n.report_date = d.report_date + 1
  WHERE d.report_date < d.monday + 7 GROUP BY d.file, d.monday),
final AS (SELECT file, CAST(date_trunc('week', report_date) AS DATE) AS monday, avg(inc_recovered) AS recovered, avg(inc_swabs) AS swabs
  FROM inc GROUP BY 1, 2)
SELECT l.file, isoyear(l.monday) AS iso_year, week(l.monday) AS week, f.recovered AS first_recovered, f.swabs AS first_swabs,
  l.recovered AS final_recovered, l.swabs AS final_swabs
FROM final l LEFT JOIN first f ON f.file = l.file AND f.monday = l.monday
