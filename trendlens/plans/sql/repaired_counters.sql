-- repaired_counters: base CTEs from feed_base.sql; the repaired value is the greatest, over all starts, of the least mean up to any end
WITH v AS (SELECT file, report_date, row_number() OVER (PARTITION BY file ORDER BY report_date) AS n, recovered, deaths, total_cases, swabs FROM daily),
long AS (UNPIVOT v ON recovered, deaths, total_cases, swabs INTO NAME counter VALUE y),
s AS (SELECT *, sum(y) OVER (PARTITION BY file, counter ORDER BY n) AS total FROM long),
means AS (SELECT a.file, a.counter, a.n AS start, b.n AS stop, (b.total - a.total + a.y) / (b.n - a.n + 1) AS mean
  FROM s a JOIN s b ON a.file = b.file AND a.counter = b.counter AND a.n <= b.n),
least AS (SELECT file, counter, stop AS n, min(mean) OVER (PARTITION BY file, counter, start ORDER BY stop DESC) AS low FROM means),
best AS (SELECT file, counter, n, max(low) AS y FROM least GROUP BY ALL),
wide AS (PIVOT best ON counter IN ('recovered', 'deaths', 'total_cases', 'swabs') USING first(y) GROUP BY file, n)
SELECT v.file, v.report_date, w.recovered, w.deaths, w.total_cases, w.swabs,
  greatest(abs(w.recovered - v.recovered), abs(w.deaths - v.deaths), abs(w.total_cases - v.total_cases), abs(w.swabs - v.swabs)) > 1e-6 AS changed
FROM v JOIN wide w ON w.file = v.file AND w.n = v.n
