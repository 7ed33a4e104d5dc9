WITH zh AS (
  SELECT z.borough, z.zone, CAST(hour(t.pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
    quantile_cont(CAST(t.avg_speed_mph AS DOUBLE), 0.5) AS median_speed
  FROM clean_trips t JOIN zones z ON z.location_id = t.pu_location_id
  GROUP BY ALL HAVING count(*) >= 100
), ranked AS (
  SELECT pickup_hour, borough, zone, trips,
    CAST(round(CAST(printf('%.14e', median_speed) AS DECIMAL(38,18)), 2) AS DECIMAL(8,2)) AS median_speed_mph,
    CAST(rank() OVER (PARTITION BY pickup_hour ORDER BY median_speed) AS INTEGER) AS slowness_rank
  FROM zh
)
SELECT * FROM ranked WHERE slowness_rank <= 5 ORDER BY pickup_hour, slowness_rank, borough, zone
