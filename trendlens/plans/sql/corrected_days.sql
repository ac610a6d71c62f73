-- corrected_days: base CTEs from feed_base.sql
SELECT file, report_date, CAST(count(*) AS INTEGER) AS versions,
  CAST(count(DISTINCT (hospitalized_with_symptoms, intensive_care, total_hospitalized, home_isolation, total_positive,
    change_total_positive, new_positive, recovered, deaths, total_cases, swabs, people_tested)) AS INTEGER) AS distinct_versions,
  min(line_no) AS first_line_no, max(line_no) AS last_line_no,
  arg_min(total_cases, line_no) AS total_cases_first, arg_max(total_cases, line_no) AS total_cases_last
FROM parsed GROUP BY file, report_date
HAVING count(DISTINCT (hospitalized_with_symptoms, intensive_care, total_hospitalized, home_isolation, total_positive,
    change_total_positive, new_positive, recovered, deaths, total_cases, swabs, people_tested)) > 1
