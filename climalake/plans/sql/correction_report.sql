-- Values that a later file delivers again, with the value before and the current one.
WITH raw AS (
  SELECT *,
         TRY_CAST(substr(src_file, 1, 4) AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
  FROM obs_raw
),
lake AS (
  SELECT id, parsed_date AS date, file_year AS year, element, data_value, m_flag, s_flag,
         obs_time, src_file, landed_at
  FROM raw
  WHERE starts_with(id, 'RS') AND (q_flag IS NULL OR q_flag = '')
    AND year(parsed_date) = file_year
),
staged AS (
  SELECT id AS station_id, date AS obs_date, element,
         TRY_CAST(trim(data_value) AS BIGINT) AS data_value, src_file, landed_at
  FROM lake
  WHERE element IN ('TMIN', 'TMAX', 'TAVG', 'PRCP', 'SNWD', 'MDPR')
    AND regexp_full_match(trim(data_value), '-?[0-9]+')
    AND TRY_CAST(trim(data_value) AS BIGINT) IS NOT NULL
),
files AS (
  SELECT station_id, obs_date, element, landed_at, src_file,
         CAST(CASE element WHEN 'TMIN' THEN min(data_value) WHEN 'TAVG' THEN avg(data_value)
              ELSE max(data_value) END AS DOUBLE) AS value
  FROM staged GROUP BY station_id, obs_date, element, landed_at, src_file
),
numbered AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS delivery_no, lag(value) OVER w AS old_value
  FROM files WINDOW w AS (PARTITION BY station_id, obs_date, element ORDER BY landed_at, src_file)
),
latest AS (
  SELECT station_id, obs_date, element, arg_max(value, delivery_no) AS current_value
  FROM numbered GROUP BY station_id, obs_date, element
)
SELECT station_id, obs_date, element, delivery_no, src_file, landed_at, old_value,
       value AS new_value, old_value <> value AS corrected, current_value
FROM numbered JOIN latest USING (station_id, obs_date, element)
WHERE delivery_no > 1
