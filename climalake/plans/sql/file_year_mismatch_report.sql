-- Valid-date rows filed under another year.
WITH raw AS (
  SELECT *,
         TRY_CAST(substr(src_file, 1, 4) AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
  FROM obs_raw
)
SELECT src_file, year(parsed_date) AS data_year, count(*) AS rows
FROM raw
WHERE parsed_date IS NOT NULL AND (file_year IS NULL OR year(parsed_date) <> file_year)
GROUP BY src_file, year(parsed_date)
