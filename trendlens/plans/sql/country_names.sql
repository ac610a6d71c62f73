-- country_names: base CTEs from series_base.sql
SELECT s.country, coalesce(c.country_name, s.country) AS display_name
FROM strings s LEFT JOIN countries c ON c.country_code = s.country
