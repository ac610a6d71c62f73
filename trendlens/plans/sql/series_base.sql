-- Series lines split as CSV, validated against their file's header; long rows of each location's latest line.
WITH raw AS (
  SELECT file, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: CASE WHEN prefix(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM series_lines
), heads AS (
  SELECT file, line AS header_line, len(f) AS header_n,
         list_transform(f[5:], lambda l: make_date(2000 + CAST(string_split(l, '/')[3] AS INTEGER),
                                              CAST(string_split(l, '/')[1] AS INTEGER),
                                              CAST(string_split(l, '/')[2] AS INTEGER))) AS header_dates
  FROM raw WHERE line_no = 0
), classified AS (
  SELECT r.file, r.line_no, r.line, r.f, h.header_dates, (r.line = h.header_line) AS is_header,
         CASE
           WHEN len(r.f) < 5 THEN 'short'
           WHEN len(r.f) > h.header_n THEN 'too_long'
           WHEN list_bool_or(list_transform(r.f[5:], lambda x: x <> '' AND NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?'))) THEN 'bad_number'
           WHEN list_bool_and(list_transform(r.f[5:], lambda x: x = '')) THEN 'no_observations'
         END AS reason,
         NULLIF(r.f[1], '') AS province, NULLIF(r.f[2], '') AS country
  FROM raw r LEFT JOIN heads h ON h.file = r.file
), valid AS (
  SELECT *, concat_ws(',', CASE WHEN NOT regexp_full_match(province, '[0-9]+') THEN province END,
                           CASE WHEN NOT regexp_full_match(country, '[0-9]+') THEN country END) AS location
  FROM classified WHERE NOT is_header AND reason IS NULL
), winners AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY location ORDER BY file DESC, line_no DESC) = 1
), cells AS (
  SELECT location, province, country, unnest(f[5:]) AS cell, unnest(header_dates) AS date FROM winners
), long AS (
  SELECT location, province, country, date, CAST(cell AS DOUBLE) AS value FROM cells WHERE cell <> ''
), continents AS (
  SELECT country_code, country_code3, country_name, continent_code,
         CASE continent_code WHEN 'NA' THEN 'AMERICA' WHEN 'SA' THEN 'AMERICA' WHEN 'AS' THEN 'ASIA'
              WHEN 'EU' THEN 'EUROPA' WHEN 'OC' THEN 'OCEANIA' WHEN 'AN' THEN 'ANTARTIDE'
              WHEN 'AF' THEN 'AFRICA' END AS continent
  FROM countries
), strings AS (
  SELECT DISTINCT country FROM long WHERE country IS NOT NULL
), aliased AS (
  SELECT s.country, coalesce(a.country_code, s.country) AS resolved
  FROM strings s LEFT JOIN country_aliases a ON a.alias = s.country
), matches AS (
  SELECT a.country, c.country_code,
         CASE WHEN c.country_code = a.resolved THEN 1 WHEN c.country_name = a.resolved THEN 2 ELSE 3 END AS prio
  FROM aliased a JOIN countries c
    ON c.country_code = a.resolved OR c.country_name = a.resolved OR contains(c.country_name, a.resolved)
), best AS (
  SELECT country, country_code FROM matches
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY prio, country_code) = 1
), resolved AS (
  SELECT s.country, b.country_code, c.continent
  FROM strings s LEFT JOIN best b ON b.country = s.country LEFT JOIN continents c ON c.country_code = b.country_code
), slopes AS (
  SELECT location, count(*) AS n,
         CAST(count(*) * sum(CAST(date - DATE '1970-01-01' AS HUGEINT) * CAST(round(value * 1000000) AS HUGEINT))
              - sum(CAST(date - DATE '1970-01-01' AS HUGEINT)) * sum(CAST(round(value * 1000000) AS HUGEINT)) AS DOUBLE)
         / 1000000.0
         / CAST(count(*) * sum(CAST(date - DATE '1970-01-01' AS HUGEINT) * CAST(date - DATE '1970-01-01' AS HUGEINT))
              - sum(CAST(date - DATE '1970-01-01' AS HUGEINT)) * sum(CAST(date - DATE '1970-01-01' AS HUGEINT)) AS DOUBLE) AS slope
  FROM long GROUP BY location HAVING count(*) >= 2
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY slope DESC, location) AS rank FROM slopes
), top100 AS (
  SELECT l.*, r.slope FROM long l JOIN ranked r ON r.location = l.location WHERE r.rank <= 100
)
