-- country_daily_totals: base CTEs from feed_base.sql
SELECT country, report_date, count(*) AS feeds, sum(total_positive) AS total_positive,
  sum(new_positive) AS new_positive, sum(recovered) AS recovered, sum(deaths) AS deaths,
  sum(total_cases) AS total_cases, sum(swabs) AS swabs, sum(people_tested) AS people_tested
FROM daily GROUP BY country, report_date
