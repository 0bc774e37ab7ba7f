-- Arrival lag of each daily drop file.
WITH raw AS (
  SELECT *,
         TRY_CAST(substr(src_file, 1, 4) AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
  FROM obs_raw
),
drops AS (
  SELECT src_file, landed_at, parsed_date,
         datediff('day', parsed_date, CAST(timezone('UTC', landed_at) AS DATE)) AS lag
  FROM raw WHERE contains(src_file, '_')
)
SELECT src_file, min(landed_at) AS landed_at, count(*) AS rows, count(parsed_date) AS dated_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 7) AS late_rows
FROM drops GROUP BY src_file
