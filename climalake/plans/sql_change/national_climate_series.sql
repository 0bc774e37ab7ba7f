-- Yearly anomalies weighted by area. Reads daily, region_members and region_centroids.
WITH d AS (
  SELECT station_id, year(obs_date) AS year, month(obs_date) AS month,
         nullif(tmin, -9999) + nullif(tmax, -9999) AS t, nullif(prcp, -9999) AS p
  FROM daily
),
months AS (
  SELECT station_id, year, month, avg(t) / 20 AS t, avg(p) / 10 AS p FROM d GROUP BY ALL
),
normals AS (
  SELECT station_id, month, avg(t) AS t, avg(p) AS p
  FROM months WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL
),
anomalies AS (
  SELECT m.station_id, m.year, r.feature_id, m.t - n.t AS t, m.p - n.p AS p
  FROM months m JOIN normals n USING (station_id, month) JOIN region_members r USING (station_id)
),
regional AS (SELECT year, feature_id, avg(t) AS t, avg(p) AS p FROM anomalies GROUP BY ALL),
weights AS (
  SELECT feature_id, area * cos(radians(region_lat)) AS w FROM region_centroids
)
SELECT year, sum(t * w) / sum(w) FILTER (WHERE t IS NOT NULL) AS temp_anomaly_c,
       sum(p * w) / sum(w) FILTER (WHERE p IS NOT NULL) AS prcp_anomaly_mm,
       (SELECT count(DISTINCT station_id) FROM anomalies a
        WHERE a.year = regional.year AND (t IS NOT NULL OR p IS NOT NULL)) AS stations,
       coalesce(sum(w) FILTER (WHERE t IS NOT NULL), 0) / (SELECT sum(w) FROM weights)
         AS temp_area_share
FROM regional JOIN weights USING (feature_id)
GROUP BY year HAVING count(t) + count(p) > 0
