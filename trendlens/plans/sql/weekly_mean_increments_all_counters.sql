-- weekly_mean_increments_all_counters: base CTEs from feed_base.sql
WITH x AS (
  SELECT d.file, d.report_date,
    CASE WHEN n.file IS NULL THEN 0 ELSE n.recovered - d.recovered END AS i_recovered,
    CASE WHEN n.file IS NULL THEN 0 ELSE n.deaths - d.deaths END AS i_deaths,
    CASE WHEN n.file IS NULL THEN 0 ELSE n.total_cases - d.total_cases END AS i_total_cases,
    CASE WHEN n.file IS NULL THEN 0 ELSE n.swabs - d.swabs END AS i_swabs,
    CASE WHEN n.file IS NULL THEN 0 ELSE n.people_tested - d.people_tested END AS i_people_tested
  FROM daily d LEFT JOIN daily n ON n.file = d.file AND n.report_date = d.report_date + 1)
SELECT file, isoyear(report_date) AS iso_year, week(report_date) AS week, avg(i_recovered) AS mean_recovered,
  avg(i_deaths) AS mean_deaths, avg(i_total_cases) AS mean_total_cases, avg(i_swabs) AS mean_swabs,
  avg(i_people_tested) AS mean_people_tested
FROM x GROUP BY 1, 2, 3
