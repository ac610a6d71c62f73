-- weekly_new_cases_by_continent: base CTEs from feed_base.sql
SELECT iso_year, week, continent, count(DISTINCT file) AS feeds, count(*) AS days, sum(inc_total_cases) AS new_cases
FROM inc_continent GROUP BY 1, 2, 3
