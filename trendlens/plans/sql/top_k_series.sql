-- top_k_series: base CTEs from series_base.sql
SELECT location, date, value, slope FROM top100
