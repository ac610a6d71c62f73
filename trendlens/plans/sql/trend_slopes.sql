-- trend_slopes: base CTEs from series_base.sql
SELECT location, n, slope FROM slopes
