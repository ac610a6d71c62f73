-- top_feeds_by_weekly_cases: base CTEs from feed_base.sql
WITH w AS (SELECT isoyear(report_date) AS iso_year, week(report_date) AS week, file, sum(inc_total_cases) AS cases FROM inc GROUP BY 1, 2, 3)
SELECT iso_year, week, CAST(row_number() OVER (PARTITION BY iso_year, week ORDER BY cases DESC, file) AS INTEGER) AS rank, file, cases
FROM w QUALIFY rank <= 20
