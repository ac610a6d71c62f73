-- parse_report_lines: base CTEs from feed_base.sql
SELECT * FROM parsed
