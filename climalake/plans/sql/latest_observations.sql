-- Latest delivered value of every clean station, date and element.
WITH raw AS (
  SELECT *,
         TRY_CAST(substr(src_file, 1, 4) AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed_date
  FROM obs_raw
),
clean AS (
  SELECT id, parsed_date AS date, element, data_value, m_flag, s_flag, obs_time, src_file, landed_at
  FROM raw
  WHERE starts_with(id, 'RS') AND (q_flag IS NULL OR q_flag = '') AND year(parsed_date) = file_year
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, date, element
            ORDER BY landed_at DESC, src_file DESC, data_value DESC, m_flag DESC NULLS LAST,
                     s_flag DESC NULLS LAST, obs_time DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id, date, element) AS copies
  FROM clean
),
files AS (SELECT id, date, element, count(DISTINCT src_file) AS files FROM clean GROUP BY ALL)
SELECT r.id, r.date, r.element, r.data_value, r.m_flag, r.s_flag, r.obs_time, r.src_file,
       r.landed_at, r.copies, f.files
FROM ranked r JOIN files f ON f.id = r.id AND f.date = r.date AND f.element = r.element
WHERE r.rn = 1
