-- Stations silent for 30 days before 2025-07-01.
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
staged AS (
  SELECT id AS station_id, date AS obs_date, element,
         TRY_CAST(trim(data_value) AS BIGINT) AS data_value, m_flag, s_flag, obs_time
  FROM lake
  WHERE element IN ('TMIN', 'TMAX', 'TAVG', 'PRCP', 'SNWD', 'MDPR')
    AND regexp_full_match(trim(data_value), '-?[0-9]+')
    AND TRY_CAST(trim(data_value) AS BIGINT) IS NOT NULL
),
pivoted AS (
  SELECT station_id, obs_date,
         CAST(min(CASE WHEN element = 'TMIN' THEN data_value END) AS INTEGER) AS tmin,
         CAST(max(CASE WHEN element = 'TMAX' THEN data_value END) AS INTEGER) AS tmax,
         CAST(avg(CASE WHEN element = 'TAVG' THEN data_value END) AS DOUBLE) AS tavg,
         CAST(max(CASE WHEN element = 'PRCP' THEN data_value END) AS INTEGER) AS prcp,
         CAST(max(CASE WHEN element = 'SNWD' THEN data_value END) AS INTEGER) AS snwd,
         CAST(max(CASE WHEN element = 'MDPR' THEN data_value END) AS INTEGER) AS mdpr
  FROM staged GROUP BY station_id, obs_date
),
daily AS (
  SELECT t.station_id, t.obs_date, t.tmin, t.tmax, t.tavg, t.prcp, t.snwd, t.mdpr
  FROM daily_snapshot t
  WHERE NOT EXISTS (SELECT 1 FROM pivoted p
                    WHERE p.station_id = t.station_id AND p.obs_date = t.obs_date)
  UNION ALL
  SELECT station_id, obs_date, tmin, tmax, tavg, prcp, snwd, mdpr FROM pivoted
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
stations AS (SELECT DISTINCT * FROM stations_all WHERE starts_with(station_id, 'RS')),
last AS (SELECT station_id, max(obs_date) AS last_date FROM daily
         WHERE obs_date < DATE '2025-07-01' GROUP BY station_id),
ids AS (SELECT DISTINCT station_id FROM stations)
SELECT i.station_id, l.last_date,
       CAST(datediff('day', l.last_date, DATE '2025-07-01') AS INTEGER) AS days_silent
FROM ids i LEFT JOIN last l ON l.station_id = i.station_id
WHERE l.last_date IS NULL OR l.last_date < DATE '2025-07-01' - INTERVAL 30 DAY
