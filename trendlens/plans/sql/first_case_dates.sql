-- first_case_dates: base CTEs from series_base.sql
SELECT location, min(date) AS first_date, arg_min(value, date) AS first_value FROM long WHERE value > 0 GROUP BY location
