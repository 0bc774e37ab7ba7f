-- Staged values more than five deviations from their usual value.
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
stats AS (
  SELECT station_id, element, month(obs_date) AS m, avg(data_value) AS mean,
         stddev_pop(data_value) AS sd
  FROM staged GROUP BY station_id, element, month(obs_date)
)
SELECT s.station_id, s.obs_date, s.element, s.data_value, t.mean, t.sd
FROM staged s JOIN stats t
  ON t.station_id = s.station_id AND t.element = s.element AND t.m = month(s.obs_date)
WHERE t.sd > 0 AND abs(s.data_value - t.mean) > 5 * t.sd
