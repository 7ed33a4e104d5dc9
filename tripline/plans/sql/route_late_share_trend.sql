WITH m AS (
  SELECT pu_location_id, do_location_id, quantile_cont(CAST(duration_min AS DOUBLE), 0.5) AS route_median
  FROM clean_trips GROUP BY ALL HAVING count(*) >= 200
)
SELECT t.pu_location_id, t.do_location_id, CAST(date_trunc('month', t.pickup_ts) AS DATE) AS month,
  count(*) AS trips, m.route_median,
  CAST(count(*) FILTER (WHERE CAST(t.duration_min AS DOUBLE) > m.route_median * 1.25) AS BIGINT) AS late_trips,
  count(*) FILTER (WHERE CAST(t.duration_min AS DOUBLE) > m.route_median * 1.25) / CAST(count(*) AS DOUBLE) AS late_share
FROM clean_trips t JOIN m USING (pu_location_id, do_location_id)
GROUP BY t.pu_location_id, t.do_location_id, CAST(date_trunc('month', t.pickup_ts) AS DATE), m.route_median
