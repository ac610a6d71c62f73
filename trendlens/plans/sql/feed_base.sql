-- Feed lines cleaned, classified and parsed; daily rows = latest valid line per file and day.
WITH cleaned0 AS (
  SELECT file, line_no, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
  FROM report_lines
), cleaned1 AS (
  SELECT *, CASE WHEN prefix(t0, '"') THEN substr(t0, 2) ELSE t0 END AS t1 FROM cleaned0
), cleaned AS (
  SELECT file, line_no, received_at, line,
         CASE WHEN suffix(t1, '"') THEN left(t1, length(t1) - 1) ELSE t1 END AS text
  FROM cleaned1
), heads AS (
  SELECT file, text AS header_text FROM cleaned WHERE line_no = 0
), split AS (
  SELECT c.*, string_split(c.text, ',') AS f, (h.header_text IS NOT NULL) AS is_header
  FROM cleaned c LEFT JOIN heads h ON h.file = c.file AND h.header_text = c.text
), classified AS (
  SELECT *,
    CASE
      WHEN text = '' THEN 'empty'
      WHEN len(f) <> 16 THEN 'field_count'
      WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
           OR try_strptime(f[1], '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_date'
      WHEN NOT list_bool_and(list_transform(f[3:13], lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
           OR NOT (f[14] = '' OR (regexp_full_match(f[14], '-?[0-9]+') AND TRY_CAST(f[14] AS BIGINT) IS NOT NULL)) THEN 'bad_number'
    END AS reason
  FROM split
), parsed AS (
  SELECT file, line_no, received_at,
         strptime(f[1], '%Y-%m-%dT%H:%M:%S') AS report_time,
         CAST(strptime(f[1], '%Y-%m-%dT%H:%M:%S') AS DATE) AS report_date,
         f[2] AS country,
         CAST(f[3] AS BIGINT) AS hospitalized_with_symptoms, CAST(f[4] AS BIGINT) AS intensive_care,
         CAST(f[5] AS BIGINT) AS total_hospitalized, CAST(f[6] AS BIGINT) AS home_isolation,
         CAST(f[7] AS BIGINT) AS total_positive, CAST(f[8] AS BIGINT) AS change_total_positive,
         CAST(f[9] AS BIGINT) AS new_positive, CAST(f[10] AS BIGINT) AS recovered,
         CAST(f[11] AS BIGINT) AS deaths, CAST(f[12] AS BIGINT) AS total_cases,
         CAST(f[13] AS BIGINT) AS swabs, CAST(NULLIF(f[14], '') AS BIGINT) AS people_tested,
         NULLIF(f[15], '') AS note_local, NULLIF(f[16], '') AS note_en
  FROM classified WHERE NOT is_header AND reason IS NULL
), daily AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY file, report_date) AS INTEGER) AS versions
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY file, report_date ORDER BY line_no DESC) = 1
), inc AS (
  SELECT d.file, d.report_date, d.country,
         CASE WHEN n.file IS NULL THEN 0 ELSE n.recovered - d.recovered END AS inc_recovered,
         CASE WHEN n.file IS NULL THEN 0 ELSE n.deaths - d.deaths END AS inc_deaths,
         CASE WHEN n.file IS NULL THEN 0 ELSE n.total_cases - d.total_cases END AS inc_total_cases,
         CASE WHEN n.file IS NULL THEN 0 ELSE n.swabs - d.swabs END AS inc_swabs
  FROM daily d LEFT JOIN daily n ON n.file = d.file AND n.report_date = d.report_date + 1
), continents AS (
  SELECT country_code, country_code3, country_name, continent_code,
         CASE continent_code WHEN 'NA' THEN 'AMERICA' WHEN 'SA' THEN 'AMERICA' WHEN 'AS' THEN 'ASIA'
              WHEN 'EU' THEN 'EUROPA' WHEN 'OC' THEN 'OCEANIA' WHEN 'AN' THEN 'ANTARTIDE'
              WHEN 'AF' THEN 'AFRICA' END AS continent
  FROM countries
), inc_continent AS (
  SELECT i.*, c.continent, isoyear(i.report_date) AS iso_year, week(i.report_date) AS week
  FROM inc i LEFT JOIN continents c ON c.country_code3 = i.country
)
