-- weekly_bulletin: base CTEs from feed_base.sql; run 1 has the lines before the cutoff, run 2 has all
WITH days AS (SELECT run, p.* FROM (SELECT unnest([1, 2]) AS run) r JOIN parsed p ON run = 2 OR p.received_at < TIMESTAMP '2031-04-01'
  QUALIFY row_number() OVER (PARTITION BY run, file, report_date ORDER BY line_no DESC) = 1),
weeks AS (SELECT d.run, d.country, CAST(date_trunc('week', d.report_date) AS DATE) AS monday, CAST(sum(coalesce(n.total_cases - d.total_cases, 0)) AS BIGINT) AS new_cases,
    CAST(sum(coalesce(n.deaths - d.deaths, 0)) AS BIGINT) AS new_deaths, CAST(sum(coalesce(n.swabs - d.swabs, 0)) AS BIGINT) AS new_swabs
  FROM days d LEFT JOIN days n ON n.run = d.run AND n.file = d.file AND n.report_date = d.report_date + 1 GROUP BY ALL),
figures AS (SELECT w.*, CASE WHEN w.new_swabs > 0 THEN w.new_cases / w.new_swabs END AS positivity, w.new_cases - b.new_cases AS change
  FROM weeks w LEFT JOIN weeks b ON b.run = w.run AND b.country = w.country AND b.monday = w.monday - 7)
SELECT f.country, isoyear(f.monday) AS iso_year, week(f.monday) AS week, f.new_cases, f.new_deaths, f.new_swabs, f.positivity, f.change,
  NOT coalesce(f.new_cases = e.new_cases AND f.new_deaths = e.new_deaths AND f.new_swabs = e.new_swabs AND f.change IS NOT DISTINCT FROM e.change, false) AS revised
FROM figures f LEFT JOIN figures e ON e.run = 1 AND e.country = f.country AND e.monday = f.monday WHERE f.run = 2
