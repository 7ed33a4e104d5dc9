WITH k AS (
  SELECT pu_location_id, do_location_id, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, duration_min FROM clean_trips
), m AS (
  SELECT pu_location_id, do_location_id, pickup_hour, count(*) AS trips,
    quantile_cont(CAST(duration_min AS DOUBLE), 0.5) AS median_duration
  FROM k GROUP BY ALL HAVING count(*) >= 200
)
SELECT m.pu_location_id, m.do_location_id, m.pickup_hour, m.trips, m.median_duration,
  CAST(count(*) FILTER (WHERE CAST(k.duration_min AS DOUBLE) > m.median_duration * 1.25) AS BIGINT) AS late_trips,
  count(*) FILTER (WHERE CAST(k.duration_min AS DOUBLE) > m.median_duration * 1.25) / CAST(m.trips AS DOUBLE) AS late_share
FROM k JOIN m USING (pu_location_id, do_location_id, pickup_hour)
GROUP BY m.pu_location_id, m.do_location_id, m.pickup_hour, m.trips, m.median_duration
