-- Clean ids without a station-file entry.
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
stations_all AS (
  SELECT station_id, TRY_CAST(latitude AS DECIMAL(8,4)) AS latitude,
         TRY_CAST(longitude AS DECIMAL(9,4)) AS longitude,
         TRY_CAST(elevation AS DECIMAL(6,2)) AS elevation, name, gsn_flag,
         TRY_CAST(wmo_id AS INTEGER) AS wmo_id
  FROM (SELECT NULLIF(regexp_replace(substr(line, 1, 12), '^\s+|\s+$', '', 'g'), '') AS station_id,
         NULLIF(regexp_replace(substr(line, 13, 9), '^\s+|\s+$', '', 'g'), '') AS latitude,
         NULLIF(regexp_replace(substr(line, 22, 10), '^\s+|\s+$', '', 'g'), '') AS longitude,
         NULLIF(regexp_replace(substr(line, 32, 7), '^\s+|\s+$', '', 'g'), '') AS elevation,
         NULLIF(regexp_replace(substr(line, 39, 3), '^\s+|\s+$', '', 'g'), '') AS state,
         NULLIF(regexp_replace(substr(line, 42, 31), '^\s+|\s+$', '', 'g'), '') AS name,
         NULLIF(regexp_replace(substr(line, 73, 4), '^\s+|\s+$', '', 'g'), '') AS gsn_flag,
         NULLIF(regexp_replace(substr(line, 77, 4), '^\s+|\s+$', '', 'g'), '') AS hcn_flag,
         NULLIF(regexp_replace(substr(line, 81, 100000), '^\s+|\s+$', '', 'g'), '') AS wmo_id
        FROM station_lines)
),
stations AS (SELECT DISTINCT * FROM stations_all WHERE starts_with(station_id, 'RS'))
SELECT id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT element) AS elements
FROM lake WHERE id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY id
