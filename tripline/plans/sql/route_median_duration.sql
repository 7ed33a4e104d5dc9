SELECT pu_location_id, do_location_id, count(*) AS trips,
  quantile_cont(CAST(duration_min AS DOUBLE), 0.5) AS median_duration
FROM clean_trips GROUP BY ALL HAVING count(*) >= 200
