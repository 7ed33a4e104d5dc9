"""Column names, table schemas and fixed value lists of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Source column of a landed trip file -> raw column name, in file order.
# The airport fee is spelled ``Airport_fee`` in newer files; ``airport_fee``
# in older files satisfies it too.
SOURCE_TO_RAW: dict[str, str] = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "tpep_pickup_datetime",
    "tpep_dropoff_datetime": "tpep_dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "RatecodeID": "ratecode_id",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "payment_type": "payment_type",
    "fare_amount": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
    "Airport_fee": "airport_fee",
}
REQUIRED_SOURCE_COLUMNS: list[str] = list(SOURCE_TO_RAW)
AIRPORT_FEE = "Airport_fee"
AIRPORT_FEE_OLD = "airport_fee"
# Present in newer files and dropped without a warning.
SILENTLY_ALLOWED = [AIRPORT_FEE_OLD, "cbd_congestion_fee"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType(), nullable=False),
    ]
)
RAW_COLUMNS: list[str] = [f.name for f in RAW_SCHEMA.fields]

# Position of a row inside its landed file; kept in the raw table so that
# trip ids stay stable when a file's clean rows are rebuilt.
SOURCE_ROW = "source_row"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.ShortType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("duration_min", T.DecimalType(8, 2)),
        T.StructField("passenger_count", T.ShortType()),
        T.StructField("trip_distance_mi", T.DecimalType(8, 2)),
        T.StructField("pu_location_id", T.ShortType()),
        T.StructField("do_location_id", T.ShortType()),
        T.StructField("payment_type", T.ShortType()),
        T.StructField("fare_amount", T.DecimalType(10, 2)),
        T.StructField("tip_amount", T.DecimalType(10, 2)),
        T.StructField("total_amount", T.DecimalType(10, 2)),
        T.StructField("avg_speed_mph", T.DecimalType(6, 2)),
        T.StructField("source_file", T.StringType()),
    ]
)
CLEAN_COLUMNS: list[str] = [f.name for f in CLEAN_SCHEMA.fields]
TRIP_ID = "trip_id"
CLEAN_WITH_ID_COLUMNS: list[str] = [TRIP_ID] + CLEAN_COLUMNS

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.ShortType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
ZONE_COLUMNS: list[str] = [f.name for f in ZONE_SCHEMA.fields]

# Text values that a CSV reader with pandas defaults turns into null; an empty
# field is null as well. Matching is exact and case-sensitive.
CSV_NULL_TOKENS: list[str] = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

REGISTRY_STATUSES = ("in_progress", "completed", "failed")
