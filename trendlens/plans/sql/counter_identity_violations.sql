-- counter_identity_violations: base CTEs from feed_base.sql
SELECT file, report_date, 'hospitalized' AS rule, hospitalized_with_symptoms + intensive_care AS expected, total_hospitalized AS actual
FROM daily WHERE total_hospitalized IS DISTINCT FROM hospitalized_with_symptoms + intensive_care
UNION ALL SELECT file, report_date, 'positive', total_hospitalized + home_isolation, total_positive
FROM daily WHERE total_positive IS DISTINCT FROM total_hospitalized + home_isolation
UNION ALL SELECT file, report_date, 'cases', total_positive + recovered + deaths, total_cases
FROM daily WHERE total_cases IS DISTINCT FROM total_positive + recovered + deaths
