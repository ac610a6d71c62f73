-- series_file_summary: base CTEs from series_base.sql
WITH w AS (SELECT file, count(*) AS locations FROM winners GROUP BY file)
SELECT c.file, CAST(count(*) AS INTEGER) AS lines, CAST(count(*) FILTER (WHERE is_header) AS INTEGER) AS headers,
  CAST(count(*) FILTER (WHERE NOT is_header AND reason IS NULL) AS INTEGER) AS valid,
  CAST(count(*) FILTER (WHERE NOT is_header AND reason IS NOT NULL) AS INTEGER) AS invalid,
  CAST(count(*) FILTER (WHERE NOT is_header AND reason IS NULL) - coalesce(any_value(w.locations), 0) AS INTEGER) AS superseded,
  CAST(coalesce(any_value(w.locations), 0) AS INTEGER) AS locations
FROM classified c LEFT JOIN w ON w.file = c.file GROUP BY c.file
