-- downward_revisions: base CTEs from feed_base.sql
WITH p AS (
  SELECT file, report_date, lag(report_date) OVER w AS previous_date,
         recovered, lag(recovered) OVER w AS p_recovered, deaths, lag(deaths) OVER w AS p_deaths,
         total_cases, lag(total_cases) OVER w AS p_total_cases, swabs, lag(swabs) OVER w AS p_swabs
  FROM daily WINDOW w AS (PARTITION BY file ORDER BY report_date))
SELECT file, report_date, 'recovered' AS counter, previous_date, p_recovered AS previous_value, recovered AS value FROM p WHERE recovered < p_recovered
UNION ALL SELECT file, report_date, 'deaths', previous_date, p_deaths, deaths FROM p WHERE deaths < p_deaths
UNION ALL SELECT file, report_date, 'total_cases', previous_date, p_total_cases, total_cases FROM p WHERE total_cases < p_total_cases
UNION ALL SELECT file, report_date, 'swabs', previous_date, p_swabs, swabs FROM p WHERE swabs < p_swabs
