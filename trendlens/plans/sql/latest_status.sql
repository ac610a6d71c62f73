-- latest_status: base CTEs from feed_base.sql
SELECT file, country, report_date, total_positive, recovered, deaths, total_cases, swabs, people_tested
FROM daily QUALIFY row_number() OVER (PARTITION BY file ORDER BY report_date DESC) = 1
