-- Share of days reported per station and year.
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
g AS (
  SELECT station_id, year(obs_date) AS year, count(DISTINCT obs_date) AS days_any,
         count(DISTINCT obs_date) FILTER (WHERE tmax IS NOT NULL) AS days_tmax,
         count(DISTINCT obs_date) FILTER (WHERE tmin IS NOT NULL) AS days_tmin,
         count(DISTINCT obs_date) FILTER (WHERE prcp IS NOT NULL) AS days_prcp
  FROM daily GROUP BY station_id, year(obs_date)
)
SELECT station_id, year,
       CAST(datediff('day', make_date(year, 1, 1),
                     least(make_date(year, 12, 31), DATE '2025-06-30')) + 1 AS INTEGER) AS days_in_year,
       days_any, days_tmax, days_tmin, days_prcp,
       days_any / (datediff('day', make_date(year, 1, 1),
                            least(make_date(year, 12, 31), DATE '2025-06-30')) + 1) AS completeness
FROM g
