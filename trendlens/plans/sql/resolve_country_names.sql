-- resolve_country_names: base CTEs from series_base.sql
SELECT country, country_code, continent FROM resolved
