-- Warming on a grid, over all pairs of cell and station. Reads daily, cells and station_points.
WITH d AS (
  SELECT station_id, year(obs_date) AS year, month(obs_date) AS month, tmin + tmax AS t
  FROM daily WHERE tmin <> -9999 AND tmax <> -9999
),
changes AS (
  SELECT station_id, month,
         avg(t) FILTER (WHERE year BETWEEN 1991 AND 2020) / 20
           - avg(t) FILTER (WHERE year BETWEEN 1961 AND 1990) / 20 AS c
  FROM d GROUP BY ALL
),
near AS (
  SELECT g.latitude, g.longitude, s.station_id,
         2 * 6371.0::DOUBLE * asin(least(1, sqrt(
           pow(sin(radians(s.latitude::DOUBLE - g.latitude) / 2), 2)
           + cos(radians(g.latitude)) * cos(radians(s.latitude::DOUBLE))
           * pow(sin(radians(s.longitude::DOUBLE - g.longitude) / 2), 2)))) AS km
  FROM cells g CROSS JOIN station_points s
)
SELECT latitude, longitude, month, count(*) AS stations,
       coalesce(avg(c) FILTER (WHERE km = 0),
                sum(c / nullif(km * km, 0)) / sum(1 / nullif(km * km, 0))) AS change_c
FROM near JOIN changes USING (station_id)
WHERE km <= 300 AND c IS NOT NULL
GROUP BY latitude, longitude, month
