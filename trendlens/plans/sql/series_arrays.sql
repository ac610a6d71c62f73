-- series_arrays: base CTEs from series_base.sql
WITH axis AS (SELECT list(DISTINCT d ORDER BY d) AS dates FROM (SELECT unnest(header_dates) AS d FROM heads)),
m AS (SELECT location, map_from_entries(list((date, value))) AS mv FROM long GROUP BY location)
SELECT location, list_transform(axis.dates, lambda d: mv[d]) AS values,
  CAST(len(list_filter(list_transform(axis.dates, lambda d: mv[d]), lambda v: v IS NOT NULL)) AS INTEGER) AS n_values
FROM m, axis
