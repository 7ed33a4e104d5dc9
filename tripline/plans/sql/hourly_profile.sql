WITH h AS (
  SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
    CAST(sum(duration_min) * 100 AS HUGEINT) AS sd, count(duration_min) AS nd,
    CAST(sum(avg_speed_mph) * 100 AS HUGEINT) AS ss, count(avg_speed_mph) AS ns
  FROM clean_trips GROUP BY 1
), r AS (
  SELECT pickup_hour, trips,
    sign(sd) * ((2 * abs(sd) + nd) // (2 * nd)) AS dur_h,
    sign(ss) * ((2 * abs(ss) + ns) // (2 * ns)) AS spd_h
  FROM h
), d AS (
  SELECT *, count(*) OVER () * dur_h - sum(dur_h) OVER () AS p, count(*) OVER () AS q FROM r
)
SELECT pickup_hour, trips,
  CAST(dur_h * 0.01 AS DECIMAL(10,2)) AS avg_duration_min,
  CAST(spd_h * 0.01 AS DECIMAL(10,2)) AS avg_speed_mph,
  CAST(sign(p) * ((2 * abs(p) + q) // (2 * q)) * 0.01 AS DECIMAL(10,2)) AS delta_vs_daily_avg
FROM d ORDER BY pickup_hour
