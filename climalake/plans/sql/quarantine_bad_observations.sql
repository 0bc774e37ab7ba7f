-- Unflagged country rows that cannot be loaded, with the reason.
WITH raw AS (
  SELECT *,
         TRY_CAST(substr(src_file, 1, 4) AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
  FROM obs_raw
),
tagged AS (
  SELECT id, date, element, data_value, m_flag, q_flag, s_flag, obs_time, src_file, landed_at,
         CASE WHEN parsed_date IS NULL THEN 'bad_date'
              WHEN file_year IS NULL OR year(parsed_date) <> file_year THEN 'wrong_year'
              WHEN element IN ('TMIN', 'TMAX', 'TAVG', 'PRCP', 'SNWD', 'MDPR')
                   AND NOT (regexp_full_match(trim(data_value), '-?[0-9]+')
                            AND TRY_CAST(trim(data_value) AS BIGINT) IS NOT NULL)
                THEN 'bad_value'
         END AS reason
  FROM raw
  WHERE starts_with(id, 'RS') AND (q_flag IS NULL OR q_flag = '')
)
SELECT * FROM tagged WHERE reason IS NOT NULL
