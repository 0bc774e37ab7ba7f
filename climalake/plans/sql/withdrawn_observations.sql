-- Values whose last delivery holds only flagged rows, after an earlier one was published.
WITH rows AS (
  SELECT id AS station_id, element, src_file, landed_at,
         CAST(try_strptime(date, '%Y%m%d') AS DATE) AS obs_date,
         coalesce(q_flag, '') = '' AS good,
         CASE WHEN coalesce(q_flag, '') = '' AND regexp_full_match(trim(data_value), '-?[0-9]+')
              THEN TRY_CAST(trim(data_value) AS BIGINT) END AS value
  FROM obs_raw
  WHERE starts_with(id, 'RS') AND element IN ('TMIN', 'TMAX', 'TAVG', 'PRCP', 'SNWD', 'MDPR')
    AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    AND substr(date, 1, 4) = substr(src_file, 1, 4)
),
deliveries AS (
  SELECT station_id, obs_date, element, src_file, landed_at, bool_or(good) AS good,
         row_number() OVER (PARTITION BY station_id, obs_date, element
                            ORDER BY landed_at DESC, src_file DESC) AS place
  FROM rows GROUP BY station_id, obs_date, element, src_file, landed_at
),
published AS (
  SELECT station_id, obs_date, element,
         CAST(CASE element WHEN 'TMIN' THEN min(value) WHEN 'TAVG' THEN avg(value) ELSE max(value) END
              AS DOUBLE) AS old_value
  FROM rows WHERE value IS NOT NULL GROUP BY station_id, obs_date, element
)
SELECT station_id, obs_date, element, src_file AS withdrawn_by, landed_at AS withdrawn_at, old_value
FROM deliveries JOIN published USING (station_id, obs_date, element)
WHERE place = 1 AND NOT good
