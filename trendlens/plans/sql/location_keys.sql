-- location_keys: base CTEs from series_base.sql
SELECT file, line_no, province, country, location FROM valid
