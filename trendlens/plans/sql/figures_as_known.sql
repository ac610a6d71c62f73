-- figures_as_known: base CTEs from feed_base.sql
WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(received_at AS DATE)), max(CAST(received_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS as_of FROM parsed),
known AS (SELECT d.as_of, p.* FROM days d JOIN parsed p ON p.received_at < CAST(d.as_of + 1 AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY d.as_of, p.file ORDER BY p.report_date DESC, p.line_no DESC) = 1)
SELECT as_of, country, count(*) AS feeds, max(report_date) AS newest_report, sum(total_positive) AS total_positive, sum(recovered) AS recovered,
  sum(deaths) AS deaths, sum(total_cases) AS total_cases, sum(swabs) AS swabs
FROM known GROUP BY as_of, country
