-- Inventory years beside lake years per station and element.
WITH raw AS (
  SELECT *,
         TRY_CAST(substr(src_file, 1, 4) AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
  FROM obs_raw
),
lake AS (
  SELECT id, parsed_date AS date, file_year AS year, element, data_value, m_flag, s_flag,
         obs_time, src_file
  FROM raw
  WHERE starts_with(id, 'RS') AND (q_flag IS NULL OR q_flag = '')
    AND year(parsed_date) = file_year
),
inventory AS (
  SELECT DISTINCT station_id, TRY_CAST(latitude AS DECIMAL(8,4)) AS latitude,
         TRY_CAST(longitude AS DECIMAL(9,4)) AS longitude, element,
         TRY_CAST(firstyear AS INTEGER) AS firstyear, TRY_CAST(lastyear AS INTEGER) AS lastyear
  FROM (SELECT NULLIF(regexp_replace(substr(line, 1, 12), '^\s+|\s+$', '', 'g'), '') AS station_id,
         NULLIF(regexp_replace(substr(line, 13, 9), '^\s+|\s+$', '', 'g'), '') AS latitude,
         NULLIF(regexp_replace(substr(line, 22, 10), '^\s+|\s+$', '', 'g'), '') AS longitude,
         NULLIF(regexp_replace(substr(line, 32, 5), '^\s+|\s+$', '', 'g'), '') AS element,
         NULLIF(regexp_replace(substr(line, 37, 5), '^\s+|\s+$', '', 'g'), '') AS firstyear,
         NULLIF(regexp_replace(substr(line, 42, 100000), '^\s+|\s+$', '', 'g'), '') AS lastyear
        FROM inventory_lines)
  WHERE starts_with(station_id, 'RS')
),
obs AS (
  SELECT id AS station_id, element, min(year(date)) AS obs_first_year,
         max(year(date)) AS obs_last_year, count(DISTINCT date) AS obs_days
  FROM lake GROUP BY id, element
),
inv AS (SELECT DISTINCT station_id, element, firstyear, lastyear FROM inventory)
SELECT coalesce(i.station_id, o.station_id) AS station_id, coalesce(i.element, o.element) AS element,
       i.firstyear, i.lastyear, o.obs_first_year, o.obs_last_year, o.obs_days
FROM inv i FULL OUTER JOIN obs o ON i.station_id = o.station_id AND i.element = o.element
