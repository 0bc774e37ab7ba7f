-- Monthly climate from the pivot alone. Reads station_locations besides the input tables.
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
daily AS (SELECT * FROM pivoted),
j AS (SELECT d.*, l.region, l.region_lat, l.region_lon, l.city
      FROM daily d JOIN station_locations l ON l.station_id = d.station_id)
SELECT region, region_lat, region_lon, city, year(obs_date) AS year, month(obs_date) AS month,
       CAST(min(tmin) / 10 AS DECIMAL(7,2)) AS tmin,
       CAST(sign(sum(CAST(round(tavg * 720720000) AS BIGINT))) * ((200 * abs(CAST(sum(CAST(round(tavg * 720720000) AS BIGINT)) AS HUGEINT)) + 7207200000 * count(CAST(round(tavg * 720720000) AS BIGINT))) // (2 * 7207200000 * count(CAST(round(tavg * 720720000) AS BIGINT)))) / 100 AS DECIMAL(7,2)) AS tavg,
       CAST(max(tmax) / 10 AS DECIMAL(7,2)) AS tmax,
       CAST(sign(sum(tmin)) * ((200 * abs(CAST(sum(tmin) AS HUGEINT)) + 10 * count(tmin)) // (2 * 10 * count(tmin))) / 100 AS DECIMAL(7,2)) AS avg_tmin,
       CAST(sign(sum(tmax)) * ((200 * abs(CAST(sum(tmax) AS HUGEINT)) + 10 * count(tmax)) // (2 * 10 * count(tmax))) / 100 AS DECIMAL(7,2)) AS avg_tmax,
       CAST(sum(prcp) / 10 AS DECIMAL(10,2)) AS total_prcp,
       CAST(max(snwd) AS DECIMAL(10,2)) AS max_snowd,
       CAST(sign(sum(snwd)) * ((200 * abs(CAST(sum(snwd) AS HUGEINT)) + 1 * count(snwd)) // (2 * 1 * count(snwd))) / 100 AS DECIMAL(10,2)) AS avg_snowd
FROM j GROUP BY region, region_lat, region_lon, city, year(obs_date), month(obs_date)
