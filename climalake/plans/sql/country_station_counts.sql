-- Distinct stations per country code with the name.
WITH stations_all AS (
  SELECT station_id, TRY_CAST(latitude AS DECIMAL(8,4)) AS latitude,
         TRY_CAST(longitude AS DECIMAL(9,4)) AS longitude,
         TRY_CAST(elevation AS DECIMAL(6,2)) AS elevation, name, gsn_flag,
         TRY_CAST(wmo_id AS INTEGER) AS wmo_id
  FROM (SELECT NULLIF(regexp_replace(substr(line, 1, 12), '^\s+|\s+$', '', 'g'), '') AS station_id,
         NULLIF(regexp_replace(substr(line, 13, 9), '^\s+|\s+$', '', 'g'), '') AS latitude,
         NULLIF(regexp_replace(substr(line, 22, 10), '^\s+|\s+$', '', 'g'), '') AS longitude,
         NULLIF(regexp_replace(substr(line, 32, 7), '^\s+|\s+$', '', 'g'), '') AS elevation,
         NULLIF(regexp_replace(substr(line, 39, 3), '^\s+|\s+$', '', 'g'), '') AS state,
         NULLIF(regexp_replace(substr(line, 42, 31), '^\s+|\s+$', '', 'g'), '') AS name,
         NULLIF(regexp_replace(substr(line, 73, 4), '^\s+|\s+$', '', 'g'), '') AS gsn_flag,
         NULLIF(regexp_replace(substr(line, 77, 4), '^\s+|\s+$', '', 'g'), '') AS hcn_flag,
         NULLIF(regexp_replace(substr(line, 81, 100000), '^\s+|\s+$', '', 'g'), '') AS wmo_id
        FROM station_lines)
),
countries AS (
  SELECT NULLIF(regexp_replace(substr(line, 1, 3), '^\s+|\s+$', '', 'g'), '') AS code,
         NULLIF(regexp_replace(substr(line, 4, 100000), '^\s+|\s+$', '', 'g'), '') AS name
  FROM country_lines
),
c AS (SELECT substr(station_id, 1, 2) AS code, count(DISTINCT station_id) AS station_count
      FROM stations_all WHERE station_id IS NOT NULL GROUP BY substr(station_id, 1, 2)),
n AS (SELECT code, min(name) AS country_name FROM countries GROUP BY code)
SELECT c.code, n.country_name, c.station_count FROM c LEFT JOIN n ON n.code = c.code
