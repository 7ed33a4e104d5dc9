WITH cols AS (
  SELECT DISTINCT ON (source_file, delivery, position) source_file, delivery, position, column_name FROM file_columns
), footers AS (
  SELECT source_file, delivery, list(column_name) AS names FROM cols GROUP BY ALL
), required(column_name) AS (
  VALUES ('VendorID'), ('tpep_pickup_datetime'), ('tpep_dropoff_datetime'), ('passenger_count'), ('trip_distance'),
    ('RatecodeID'), ('store_and_fwd_flag'), ('PULocationID'), ('DOLocationID'), ('payment_type'), ('fare_amount'),
    ('extra'), ('mta_tax'), ('tip_amount'), ('tolls_amount'), ('improvement_surcharge'), ('total_amount'),
    ('congestion_surcharge'), ('Airport_fee')
), findings AS (
  SELECT f.source_file, f.delivery, 'error' AS severity
  FROM footers f JOIN required r ON NOT list_contains(f.names, r.column_name)
  WHERE NOT (r.column_name = 'Airport_fee' AND list_contains(f.names, 'airport_fee'))
  UNION ALL
  SELECT source_file, delivery, 'error' FROM footers WHERE list_contains(names, 'Airport_fee') AND list_contains(names, 'airport_fee')
  UNION ALL
  SELECT DISTINCT source_file, delivery, 'warning' || column_name FROM cols
  WHERE column_name NOT IN (SELECT column_name FROM required) AND column_name NOT IN ('airport_fee', 'cbd_congestion_fee')
), per_footer AS (
  SELECT source_file, delivery,
    count(*) FILTER (WHERE severity = 'error') AS footer_errors,
    count(*) FILTER (WHERE severity LIKE 'warning%') AS footer_warnings
  FROM findings GROUP BY ALL
), counts AS (
  SELECT source_file, delivery, count(*) AS raw_rows,
    count(*) FILTER (WHERE g_present AND g_order AND g_duration AND g_distance AND g_locations AND g_total AND g_speed) AS clean_rows
  FROM gated_all GROUP BY ALL
), deliveries AS (
  SELECT DISTINCT ON (source_file, delivery) source_file, delivery, trip_month, landed_at FROM landed_files
)
SELECT d.source_file, d.delivery, d.trip_month, d.landed_at,
  CAST(coalesce(p.footer_errors, 0) AS BIGINT) AS footer_errors,
  CAST(coalesce(p.footer_warnings, 0) AS BIGINT) AS footer_warnings,
  CAST(coalesce(c.raw_rows, 0) AS BIGINT) AS raw_rows,
  CAST(coalesce(c.clean_rows, 0) AS BIGINT) AS clean_rows,
  CAST(coalesce(c.raw_rows, 0) - coalesce(c.clean_rows, 0) AS BIGINT) AS rejected_rows,
  coalesce(p.footer_errors, 0) = 0 AS loadable
FROM deliveries d
LEFT JOIN per_footer p USING (source_file, delivery)
LEFT JOIN counts c USING (source_file, delivery)
