-- Daily precipitation, with multi-day totals spread over the days without a report.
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
amounts AS (
  SELECT id AS station_id, date, element, max(TRY_CAST(trim(data_value) AS BIGINT)) AS value
  FROM lake
  WHERE element IN ('PRCP', 'MDPR', 'DAPR') AND regexp_full_match(trim(data_value), '[0-9]+')
  GROUP BY id, date, element
),
totals AS (
  SELECT m.station_id, m.date AS last_day, m.value / 10 / d.value AS share,
         m.date - CAST(d.value - 1 AS INTEGER) AS first_day
  FROM amounts m JOIN amounts d ON m.station_id = d.station_id AND m.date = d.date
  WHERE m.element = 'MDPR' AND d.element = 'DAPR' AND d.value BETWEEN 1 AND 366
),
covered AS (
  SELECT station_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS obs_date,
         last_day, share
  FROM totals
),
reported AS (SELECT station_id, date AS obs_date, value FROM amounts WHERE element = 'PRCP' AND value IS NOT NULL)
SELECT station_id, obs_date, value / 10 AS prcp_mm, 'reported' AS source FROM reported
UNION ALL
SELECT station_id, obs_date, arg_min(share, last_day) AS prcp_mm, 'spread' AS source
FROM covered ANTI JOIN reported USING (station_id, obs_date)
GROUP BY station_id, obs_date
