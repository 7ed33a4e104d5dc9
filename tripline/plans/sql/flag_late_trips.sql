WITH m AS (
  SELECT pu_location_id, do_location_id,
    quantile_cont(CAST(duration_min AS DOUBLE), 0.5) AS route_median
  FROM clean_trips GROUP BY ALL HAVING count(*) >= 200
)
SELECT t.pu_location_id, t.do_location_id, t.pickup_ts, t.dropoff_ts, t.duration_min, t.source_file,
  m.route_median, CAST(t.duration_min AS DOUBLE) > m.route_median * 1.25 AS is_late
FROM clean_trips t JOIN m USING (pu_location_id, do_location_id)
