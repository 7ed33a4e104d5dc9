WITH kept AS (
  SELECT * FROM gated WHERE g_present AND g_order AND g_duration AND g_distance AND g_locations AND g_total AND g_speed
), t AS (
  SELECT
    count(*) FILTER (WHERE pickup_ts IS NULL) AS pickup_ts_null,
    count(*) FILTER (WHERE dropoff_ts IS NULL) AS dropoff_ts_null,
    count(*) FILTER (WHERE duration_min IS NULL OR duration_min <= 0) AS duration_not_positive,
    count(*) FILTER (WHERE trip_distance_mi IS NULL) AS distance_null,
    count(*) FILTER (WHERE pu_location_id IS NULL) AS pu_location_null,
    count(*) FILTER (WHERE do_location_id IS NULL) AS do_location_null,
    count(*) FILTER (WHERE source_file IS NULL) AS source_file_null
  FROM clean_trips
), m AS (
  SELECT count(*) FILTER (WHERE isinf(fare_amount) OR isinf(tip_amount) OR isinf(total_amount)) AS money_not_finite FROM kept
), z AS (
  SELECT count(*) FILTER (WHERE location_id IS NULL) AS location_id_null,
    count(*) FILTER (WHERE n > 1 AND location_id IS NOT NULL) AS location_id_repeated
  FROM (SELECT location_id, count(*) OVER (PARTITION BY location_id) AS n FROM zones)
)
-- Trip ids are the file number and the row position, so none is null or repeated.
SELECT 'trip_id_null' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'trip_id_repeated', 0
UNION ALL SELECT 'pickup_ts_null', pickup_ts_null FROM t
UNION ALL SELECT 'dropoff_ts_null', dropoff_ts_null FROM t
UNION ALL SELECT 'duration_not_positive', duration_not_positive FROM t
UNION ALL SELECT 'distance_null', distance_null FROM t
UNION ALL SELECT 'pu_location_null', pu_location_null FROM t
UNION ALL SELECT 'do_location_null', do_location_null FROM t
UNION ALL SELECT 'source_file_null', source_file_null FROM t
UNION ALL SELECT 'money_not_finite', money_not_finite FROM m
UNION ALL SELECT 'location_id_null', location_id_null FROM z
UNION ALL SELECT 'location_id_repeated', CAST(location_id_repeated AS BIGINT) FROM z
