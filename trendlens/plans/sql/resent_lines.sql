-- resent_lines: base CTEs from feed_base.sql
SELECT file, min(line_no) AS first_line_no, max(line_no) AS last_line_no, CAST(count(*) AS INTEGER) AS copies
FROM classified WHERE NOT is_header GROUP BY file, text HAVING count(*) > 1
