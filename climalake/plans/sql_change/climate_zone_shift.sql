-- Climate zones of two periods. Reads daily, the station-by-day table.
WITH months AS (
  SELECT station_id, year(obs_date) > 1990 AS later, month(obs_date) AS month,
         avg(nullif(tmin, -9999) + nullif(tmax, -9999)) / 20 AS t,
         avg(nullif(prcp, -9999)) / 10 * 30.4375 AS p
  FROM daily WHERE year(obs_date) BETWEEN 1961 AND 2020 AND starts_with(station_id, 'RS') GROUP BY ALL
),
periods AS (
  SELECT station_id, later, max(t) AS hi, min(t) AS lo, sum(p) AS p, count(*) FILTER (WHERE t > 10) AS mild,
         2 * avg(t) + CASE WHEN sum(p) FILTER (WHERE month BETWEEN 4 AND 9) >= 0.7 * sum(p) THEN 28
                           WHEN sum(p) FILTER (WHERE month BETWEEN 4 AND 9) <= 0.3 * sum(p) THEN 0
                           ELSE 14 END AS l
  FROM months GROUP BY ALL HAVING count(t + p) = 12
),
zones AS (
  SELECT station_id, later,
         CASE WHEN hi <= 0 THEN 'EF' WHEN hi < 10 THEN 'ET' WHEN p < 5 * l THEN 'BW' WHEN p < 10 * l THEN 'BS'
              WHEN lo >= 18 THEN 'A'
              ELSE CASE WHEN lo > 0 THEN 'C' ELSE 'D' END
                || CASE WHEN hi >= 22 THEN 'a' WHEN mild >= 4 THEN 'b' WHEN lo < -38 THEN 'd' ELSE 'c' END
         END AS zone
  FROM periods
)
SELECT a.station_id, a.zone AS zone_before, b.zone AS zone_after
FROM zones a JOIN zones b USING (station_id) WHERE NOT a.later AND b.later
