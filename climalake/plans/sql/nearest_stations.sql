-- Three nearest other stations by haversine distance (all pairs).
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
stations AS (SELECT DISTINCT * FROM stations_all WHERE starts_with(station_id, 'RS')),
pts AS (SELECT DISTINCT station_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
        FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
single AS (SELECT station_id FROM pts GROUP BY station_id HAVING count(*) = 1),
p AS (SELECT * FROM pts WHERE station_id IN (SELECT station_id FROM single)),
d AS (
  SELECT a.station_id, b.station_id AS neighbor_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.station_id <> b.station_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbor_id) AS rank FROM d)
SELECT station_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM r WHERE rank <= 3
