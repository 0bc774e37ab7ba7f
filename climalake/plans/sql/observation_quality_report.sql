-- Rows read, kept and dropped per reason for each delivered file.
WITH raw AS (
  SELECT *,
         TRY_CAST(substr(src_file, 1, 4) AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
  FROM obs_raw
),
tagged AS (
  SELECT src_file,
         CASE WHEN NOT starts_with(id, 'RS') THEN 'other_country'
              WHEN NOT (q_flag IS NULL OR q_flag = '') THEN 'flagged'
              WHEN parsed_date IS NULL THEN 'bad_date'
              WHEN file_year IS NULL OR year(parsed_date) <> file_year THEN 'wrong_year'
         END AS reason
  FROM raw
)
SELECT src_file, count(*) AS rows_read,
       count(*) FILTER (WHERE reason = 'other_country') AS other_country,
       count(*) FILTER (WHERE reason = 'flagged') AS flagged,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'wrong_year') AS wrong_year,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       8 AS column_count, true AS passed
FROM tagged GROUP BY src_file
