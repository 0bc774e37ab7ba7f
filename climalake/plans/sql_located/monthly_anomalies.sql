-- Monthly mean maxima against the 1991-2020 average. Reads station_locations besides the input tables.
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
j AS (SELECT d.*, l.region, l.region_lat, l.region_lon, l.city
      FROM daily d JOIN station_locations l ON l.station_id = d.station_id),
m AS (
  SELECT region, region_lat, region_lon, city, year(obs_date) AS year, month(obs_date) AS month,
         CAST(sign(sum(tmax)) * ((200 * abs(CAST(sum(tmax) AS HUGEINT)) + 10 * count(tmax)) // (2 * 10 * count(tmax))) / 100 AS DECIMAL(7,2)) AS avg_tmax
  FROM j GROUP BY region, region_lat, region_lon, city, year(obs_date), month(obs_date)
),
b AS (
  SELECT region, region_lat, region_lon, city, month, avg(CAST(avg_tmax AS DOUBLE)) AS baseline
  FROM m WHERE year BETWEEN 1991 AND 2020 GROUP BY region, region_lat, region_lon, city, month
)
SELECT m.region, m.region_lat, m.region_lon, m.city, m.year, m.month, m.avg_tmax, b.baseline,
       CAST(m.avg_tmax AS DOUBLE) - b.baseline AS anomaly
FROM m LEFT JOIN b
  ON b.region IS NOT DISTINCT FROM m.region AND b.region_lat IS NOT DISTINCT FROM m.region_lat
 AND b.region_lon IS NOT DISTINCT FROM m.region_lon AND b.city IS NOT DISTINCT FROM m.city
 AND b.month = m.month
