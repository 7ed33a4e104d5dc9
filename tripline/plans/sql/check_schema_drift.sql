WITH cols AS (
  SELECT DISTINCT ON (source_file, delivery, position) source_file, delivery, position, column_name FROM file_columns
), footers AS (
  SELECT source_file, delivery, list(column_name) AS names FROM cols GROUP BY ALL
), required(column_name) AS (
  VALUES ('VendorID'), ('tpep_pickup_datetime'), ('tpep_dropoff_datetime'), ('passenger_count'), ('trip_distance'),
    ('RatecodeID'), ('store_and_fwd_flag'), ('PULocationID'), ('DOLocationID'), ('payment_type'), ('fare_amount'),
    ('extra'), ('mta_tax'), ('tip_amount'), ('tolls_amount'), ('improvement_surcharge'), ('total_amount'),
    ('congestion_surcharge'), ('Airport_fee')
), missing AS (
  SELECT f.source_file, f.delivery, r.column_name, 'missing' AS finding, 'error' AS severity
  FROM footers f JOIN required r ON NOT list_contains(f.names, r.column_name)
  WHERE NOT (r.column_name = 'Airport_fee' AND list_contains(f.names, 'airport_fee'))
), both_fees AS (
  SELECT source_file, delivery, 'Airport_fee' AS column_name, 'both_airport_fee' AS finding, 'error' AS severity
  FROM footers WHERE list_contains(names, 'Airport_fee') AND list_contains(names, 'airport_fee')
), unexpected AS (
  SELECT DISTINCT source_file, delivery, column_name, 'unexpected' AS finding, 'warning' AS severity
  FROM cols WHERE column_name NOT IN (SELECT column_name FROM required) AND column_name NOT IN ('airport_fee', 'cbd_congestion_fee')
)
SELECT * FROM missing UNION ALL SELECT * FROM both_fees UNION ALL SELECT * FROM unexpected
