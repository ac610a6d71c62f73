-- weekly_slices: base CTEs from series_base.sql
SELECT location, isoyear(date) AS iso_year, week(date) AS week, list(value ORDER BY date) AS values FROM long GROUP BY 1, 2, 3
