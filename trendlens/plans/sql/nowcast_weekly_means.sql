-- nowcast_weekly_means: base CTEs from feed_base.sql; age 99 stands for all lines
WITH weeks AS (SELECT DISTINCT file, CAST(date_trunc('week', report_date) AS DATE) AS monday FROM daily),
ages AS (SELECT unnest([0, 1, 2, 3, 4, 99]) AS age),
known AS (SELECT w.file, w.monday, a.age, p.report_date, p.country, p.recovered, p.swabs
  FROM weeks w CROSS JOIN ages a JOIN parsed p ON p.file = w.file AND p.report_date BETWEEN w.monday AND w.monday + 7
    AND (a.age = 99 OR p.received_at < CAST(w.monday + 8 + 7 * a.age AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY w.file, w.monday, a.age, p.report_date ORDER BY p.line_no DESC) = 1),
means AS (SELECT d.file, d.monday, d.age, arg_max(d.country, d.report_date) AS country,
    avg(coalesce(n.recovered - d.recovered, 0)) AS recovered, avg(coalesce(n.swabs - d.swabs, 0)) AS swabs
  FROM known d LEFT JOIN known n ON n.file = d.file AND n.monday = d.monday AND n.age = d.age AND n.report_date = d.report_date + 1
  WHERE d.report_date < d.monday + 7 GROUP BY d.file, d.monday, d.age),
f AS (SELECT m.monday, c.continent, m.age, sum(m.recovered) AS recovered, sum(m.swabs) AS swabs
  FROM means m LEFT JOIN continents c ON c.country_code3 = m.country GROUP BY ALL),
world AS (SELECT monday, age, sum(recovered) AS recovered, sum(swabs) AS swabs FROM f GROUP BY ALL),
growth AS (SELECT w.monday, b.age, sum(b.recovered) AS r0, sum(a.recovered) AS r1, sum(b.swabs) AS s0, sum(a.swabs) AS s1
  FROM (SELECT DISTINCT monday FROM f) w JOIN world b ON b.age < 4 AND b.monday <= w.monday - 7 * (b.age + 1)
    LEFT JOIN world a ON a.monday = b.monday AND a.age = b.age + 1 GROUP BY ALL),
factors AS (SELECT monday, product(CASE WHEN r0 > 0 AND r1 > 0 THEN r1 / r0 ELSE 1 END) AS recovered,
    product(CASE WHEN s0 > 0 AND s1 > 0 THEN s1 / s0 ELSE 1 END) AS swabs FROM growth GROUP BY monday)
SELECT isoyear(l.monday) AS iso_year, week(l.monday) AS week, l.continent,
  coalesce(e.recovered, 0) AS first_recovered, coalesce(e.recovered, 0) * coalesce(g.recovered, 1) AS estimated_recovered, l.recovered AS final_recovered,
  coalesce(e.swabs, 0) AS first_swabs, coalesce(e.swabs, 0) * coalesce(g.swabs, 1) AS estimated_swabs, l.swabs AS final_swabs
FROM f l LEFT JOIN f e ON e.monday = l.monday AND e.continent IS NOT DISTINCT FROM l.continent AND e.age = 0
  LEFT JOIN factors g ON g.monday = l.monday
WHERE l.age = 99
