-- Hottest and coldest station-day per region and year. Reads station_locations besides the input tables.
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
pairs AS (SELECT DISTINCT station_id, region FROM station_locations),
j AS (SELECT d.*, p.region FROM daily d JOIN pairs p ON p.station_id = d.station_id),
g AS (SELECT DISTINCT region, year(obs_date) AS year FROM j),
hot AS (
  SELECT region, year(obs_date) AS year, tmax, obs_date, station_id,
         row_number() OVER (PARTITION BY region, year(obs_date)
                            ORDER BY tmax DESC, obs_date, station_id) AS rn
  FROM j WHERE tmax IS NOT NULL
),
cold AS (
  SELECT region, year(obs_date) AS year, tmin, obs_date, station_id,
         row_number() OVER (PARTITION BY region, year(obs_date)
                            ORDER BY tmin ASC, obs_date, station_id) AS rn
  FROM j WHERE tmin IS NOT NULL
)
SELECT g.region, g.year, CAST(h.tmax / 10 AS DECIMAL(7,1)) AS hottest_c, h.obs_date AS hottest_date,
       h.station_id AS hottest_station, CAST(c.tmin / 10 AS DECIMAL(7,1)) AS coldest_c,
       c.obs_date AS coldest_date, c.station_id AS coldest_station
FROM g
LEFT JOIN hot h ON h.region IS NOT DISTINCT FROM g.region AND h.year = g.year AND h.rn = 1
LEFT JOIN cold c ON c.region IS NOT DISTINCT FROM g.region AND c.year = g.year AND c.rn = 1
