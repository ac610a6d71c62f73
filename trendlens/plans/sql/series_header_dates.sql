-- series_header_dates: base CTEs from series_base.sql
SELECT DISTINCT l AS label,
  make_date(2000 + CAST(string_split(l, '/')[3] AS INTEGER), CAST(string_split(l, '/')[1] AS INTEGER), CAST(string_split(l, '/')[2] AS INTEGER)) AS date,
  isoyear(make_date(2000 + CAST(string_split(l, '/')[3] AS INTEGER), CAST(string_split(l, '/')[1] AS INTEGER), CAST(string_split(l, '/')[2] AS INTEGER))) AS iso_year,
  week(make_date(2000 + CAST(string_split(l, '/')[3] AS INTEGER), CAST(string_split(l, '/')[1] AS INTEGER), CAST(string_split(l, '/')[2] AS INTEGER))) AS week
FROM (SELECT unnest(f[5:]) AS l FROM raw WHERE line_no = 0)
