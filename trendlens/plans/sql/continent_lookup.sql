-- continent_lookup: base CTEs from series_base.sql
SELECT country_code, country_name, continent_code, continent FROM continents
