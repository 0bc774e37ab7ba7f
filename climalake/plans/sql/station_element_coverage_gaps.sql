-- Runs of more than 30 missing days between two reports of a station and element.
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
reported AS (SELECT DISTINCT id, element, date FROM lake),
steps AS (SELECT *, lag(date) OVER (PARTITION BY id, element ORDER BY date) AS before FROM reported)
SELECT id AS station_id, element, before + 1 AS gap_start, date - 1 AS gap_end,
       CAST(date - before - 1 AS INTEGER) AS missing_days
FROM steps WHERE date - before - 1 > 30
