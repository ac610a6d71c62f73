-- quarantine_report_lines: base CTEs from feed_base.sql
SELECT file, line_no, line, reason FROM classified WHERE NOT is_header AND reason IS NOT NULL
