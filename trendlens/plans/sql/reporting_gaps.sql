-- reporting_gaps: base CTEs from feed_base.sql
WITH n AS (SELECT file, report_date, lead(report_date) OVER (PARTITION BY file ORDER BY report_date) AS nxt FROM daily)
SELECT file, CAST(report_date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end, CAST(nxt - report_date - 1 AS INTEGER) AS days
FROM n WHERE nxt - report_date > 1
