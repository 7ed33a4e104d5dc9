-- Shared definitions (DuckDB): raw rows, clean trips and typed zones.
-- NaN is found by its text form: DuckDB may fold isnan() to false from Parquet statistics.
landed AS (
  SELECT 1 AS delivery, * FROM taxi_trips
  UNION ALL BY NAME
  SELECT 2 AS delivery, * FROM trip_corrections
),
raw_all AS (
  SELECT
    delivery,
    CAST("VendorID" AS INTEGER) AS vendor_id,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    CASE WHEN lower(CAST(CAST(passenger_count AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(passenger_count AS DOUBLE) END AS passenger_count,
    CASE WHEN lower(CAST(CAST(trip_distance AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(trip_distance AS DOUBLE) END AS trip_distance,
    CASE WHEN lower(CAST(CAST("RatecodeID" AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST("RatecodeID" AS DOUBLE) END AS ratecode_id,
    CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
    CAST("PULocationID" AS INTEGER) AS pu_location_id,
    CAST("DOLocationID" AS INTEGER) AS do_location_id,
    CAST(payment_type AS BIGINT) AS payment_type,
    CASE WHEN lower(CAST(CAST(fare_amount AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(fare_amount AS DOUBLE) END AS fare_amount,
    CASE WHEN lower(CAST(CAST(extra AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(extra AS DOUBLE) END AS extra,
    CASE WHEN lower(CAST(CAST(mta_tax AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(mta_tax AS DOUBLE) END AS mta_tax,
    CASE WHEN lower(CAST(CAST(tip_amount AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(tip_amount AS DOUBLE) END AS tip_amount,
    CASE WHEN lower(CAST(CAST(tolls_amount AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(tolls_amount AS DOUBLE) END AS tolls_amount,
    CASE WHEN lower(CAST(CAST(improvement_surcharge AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(improvement_surcharge AS DOUBLE) END AS improvement_surcharge,
    CASE WHEN lower(CAST(CAST(total_amount AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(total_amount AS DOUBLE) END AS total_amount,
    CASE WHEN lower(CAST(CAST(congestion_surcharge AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(congestion_surcharge AS DOUBLE) END AS congestion_surcharge,
    CASE WHEN lower(CAST(CAST(airport_fee AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST(airport_fee AS DOUBLE) END AS airport_fee,
    CAST(source_file AS VARCHAR) AS source_file
  FROM landed
),
timed_all AS (
  SELECT *,
    date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us,
    CASE WHEN date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
         THEN trip_distance / (CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 3600000000.0)
    END AS mph
  FROM raw_all
),
gated_all AS (
  SELECT *,
    coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL, false) AS g_present,
    coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS g_order,
    coalesce(us BETWEEN 60000000 AND 14400000000, false) AS g_duration,
    coalesce(trip_distance > 0 AND trip_distance < 100, false) AS g_distance,
    coalesce(pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265, false) AS g_locations,
    coalesce(total_amount >= 0, false) AS g_total,
    coalesce(mph < 90, false) AS g_speed
  FROM timed_all
),
raw_trips AS (SELECT * EXCLUDE (delivery) FROM raw_all WHERE delivery = 1),
gated AS (SELECT * EXCLUDE (delivery) FROM gated_all WHERE delivery = 1),
clean_trips AS (
  SELECT
    CAST(vendor_id AS SMALLINT) AS vendor_id,
    tpep_pickup_datetime AS pickup_ts,
    tpep_dropoff_datetime AS dropoff_ts,
    CAST(((us * 100 + 30000000) // 60000000) * 0.01 AS DECIMAL(8,2)) AS duration_min,
    CAST(round_even(nullif(passenger_count, 0), 0) AS SMALLINT) AS passenger_count,
    CAST(round(CAST(printf('%.14e', trip_distance) AS DECIMAL(38,18)), 2) AS DECIMAL(8,2)) AS trip_distance_mi,
    CAST(pu_location_id AS SMALLINT) AS pu_location_id,
    CAST(do_location_id AS SMALLINT) AS do_location_id,
    CAST(payment_type AS SMALLINT) AS payment_type,
    CASE WHEN isfinite(fare_amount) THEN CAST(round(CAST(printf('%.14e', fare_amount) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS fare_amount,
    CASE WHEN isfinite(tip_amount) THEN CAST(round(CAST(printf('%.14e', tip_amount) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS tip_amount,
    CASE WHEN isfinite(total_amount) THEN CAST(round(CAST(printf('%.14e', total_amount) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS total_amount,
    CAST(round(CAST(printf('%.14e', mph) AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) AS avg_speed_mph,
    source_file
  FROM gated
  WHERE g_present AND g_order AND g_duration AND g_distance AND g_locations AND g_total AND g_speed
),
zones AS (
  SELECT
    CAST(CASE WHEN CAST("LocationID" AS VARCHAR) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE "LocationID" END AS SMALLINT) AS location_id,
    CASE WHEN "Borough" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE "Borough" END AS borough,
    CASE WHEN "Zone" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE "Zone" END AS zone,
    CASE WHEN service_zone IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE service_zone END AS service_zone
  FROM taxi_zones
),
-- Load bookkeeping: footer errors, per-delivery counts and the end state of a backfill.
footer_names AS (
  SELECT source_file, delivery, list(column_name) AS names
  FROM (SELECT DISTINCT ON (source_file, delivery, position) source_file, delivery, position, column_name FROM file_columns)
  GROUP BY ALL
),
footer_errors AS (
  SELECT source_file, delivery FROM footer_names
  WHERE len(list_filter(['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
      'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'extra',
      'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'Airport_fee'],
      lambda x: NOT list_contains(names, x) AND NOT (x = 'Airport_fee' AND list_contains(names, 'airport_fee')))) > 0
    OR (list_contains(names, 'Airport_fee') AND list_contains(names, 'airport_fee'))
),
delivery_counts AS (
  SELECT source_file, delivery, count(*) AS raw_rows,
    count(*) FILTER (WHERE g_present AND g_order AND g_duration AND g_distance AND g_locations AND g_total AND g_speed) AS clean_rows,
    count(*) FILTER (WHERE g_present AND g_order AND g_duration AND g_distance AND g_locations AND g_total AND g_speed
      AND (vendor_id NOT BETWEEN -32768 AND 32767 OR payment_type NOT BETWEEN -32768 AND 32767
        OR round_even(nullif(passenger_count, 0), 0) NOT BETWEEN -32768 AND 32767
        OR isinf(fare_amount) OR isinf(tip_amount) OR isinf(total_amount)
        OR abs(fare_amount) >= 99999999.995 OR abs(tip_amount) >= 99999999.995 OR abs(total_amount) >= 99999999.995)) AS blocked_rows
  FROM gated_all GROUP BY ALL
),
zone_ok AS (
  SELECT count(location_id) = count(*) AND count(DISTINCT location_id) = count(*) AS ok FROM zones
),
first_files AS (
  SELECT source_file, row_number() OVER (ORDER BY trip_month, source_file) AS k
  FROM (SELECT DISTINCT source_file, trip_month FROM landed_files WHERE delivery = 1)
),
first_state AS (
  SELECT f.source_file, f.k,
    EXISTS (SELECT 1 FROM footer_errors e WHERE e.source_file = f.source_file AND e.delivery = 1) AS drift,
    coalesce(c.raw_rows, 0) AS raw_rows, coalesce(c.clean_rows, 0) AS clean_rows, coalesce(c.blocked_rows, 0) > 0 AS blocked
  FROM first_files f LEFT JOIN delivery_counts c ON c.source_file = f.source_file AND c.delivery = 1
),
backfill_stop AS (
  SELECT coalesce(min(k) FILTER (WHERE drift OR blocked), 1000000000) AS k FROM first_state
),
backfill_state AS (
  SELECT s.source_file,
    CASE WHEN s.k < b.k THEN 'completed' ELSE 'failed' END AS status,
    CAST(s.raw_rows AS BIGINT) AS row_count,
    CAST(s.raw_rows AS BIGINT) AS raw_rows,
    CAST(CASE WHEN s.k < b.k THEN s.clean_rows ELSE 0 END AS BIGINT) AS clean_rows
  FROM first_state s, backfill_stop b
  WHERE (SELECT ok FROM zone_ok) AND (s.k < b.k OR (s.k = b.k AND NOT s.drift))
)

