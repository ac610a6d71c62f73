-- feed_summary: base CTEs from feed_base.sql
SELECT file, CAST(count(*) AS INTEGER) AS lines,
  CAST(count(*) FILTER (WHERE is_header) AS INTEGER) AS headers,
  CAST(count(*) FILTER (WHERE NOT is_header AND reason IS NULL) AS INTEGER) AS valid,
  CAST(count(*) FILTER (WHERE NOT is_header AND reason IS NOT NULL) AS INTEGER) AS invalid,
  CAST(count(DISTINCT CASE WHEN NOT is_header AND reason IS NULL THEN CAST(strptime(f[1], '%Y-%m-%dT%H:%M:%S') AS DATE) END) AS INTEGER) AS days,
  min(CASE WHEN NOT is_header AND reason IS NULL THEN CAST(strptime(f[1], '%Y-%m-%dT%H:%M:%S') AS DATE) END) AS first_date,
  max(CASE WHEN NOT is_header AND reason IS NULL THEN CAST(strptime(f[1], '%Y-%m-%dT%H:%M:%S') AS DATE) END) AS last_date
FROM classified GROUP BY file
