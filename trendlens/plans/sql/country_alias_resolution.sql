-- country_alias_resolution: base CTEs from series_base.sql
SELECT country, resolved FROM aliased
