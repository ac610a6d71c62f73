-- continent_daily_totals: base CTEs from series_base.sql
SELECT r.continent, l.date, count(*) AS locations, sum(l.value) AS total
FROM long l LEFT JOIN resolved r ON r.country = l.country GROUP BY 1, 2
