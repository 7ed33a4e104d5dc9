"""Builders of small raw-trip frames for tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripline.schemas import RAW_SCHEMA, SOURCE_ROW

BASE_PICKUP = dt.datetime(2024, 1, 15, 8, 0, 0)


def raw_row(
    seconds: float = 600,
    miles: float | None = 2.0,
    pickup: dt.datetime | None = BASE_PICKUP,
    pu: int | None = 1,
    do: int | None = 2,
    passengers: float | None = 1.0,
    total: float | None = 10.0,
    fare: float | None = 8.0,
    tip: float | None = 1.0,
    vendor: int | None = 1,
    payment: int | None = 1,
    source_file: str = "yellow_tripdata_2024-01.parquet",
    dropoff: dt.datetime | None = None,
) -> dict:
    if dropoff is None and pickup is not None:
        dropoff = pickup + dt.timedelta(microseconds=round(seconds * 1_000_000))
    return {
        "vendor_id": vendor,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": passengers,
        "trip_distance": miles,
        "ratecode_id": 1.0,
        "store_and_fwd_flag": "N",
        "pu_location_id": pu,
        "do_location_id": do,
        "payment_type": payment,
        "fare_amount": fare,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": tip,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.5,
        "total_amount": total,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "source_file": source_file,
    }


def raw_frame(spark: SparkSession, rows: list[dict], with_position: bool = False) -> DataFrame:
    from pyspark.sql import types as T

    doubles = {f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
    names = [f.name for f in RAW_SCHEMA.fields]
    data = [tuple(float(r[n]) if n in doubles and r[n] is not None else r[n] for n in names) for r in rows]
    df = spark.createDataFrame(data, RAW_SCHEMA)
    if with_position:
        from pyspark.sql import functions as F
        from pyspark.sql import Window

        w = Window.partitionBy("source_file").orderBy(F.monotonically_increasing_id())
        df = df.withColumn(SOURCE_ROW, F.row_number().over(w).cast("long") - 1)
    return df


def clean_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Clean trips from (pu, do, pickup, duration_min, speed) tuples."""
    from decimal import Decimal

    from tripline.schemas import CLEAN_SCHEMA

    data = []
    for pu, do, pickup, minutes, speed in rows:
        data.append(
            (
                1, pickup, pickup + dt.timedelta(minutes=float(minutes)), Decimal(str(minutes)), 1,
                Decimal("1.00"), pu, do, 1, Decimal("5.00"), Decimal("0.00"), Decimal("5.00"),
                Decimal(str(speed)), "yellow_tripdata_2024-01.parquet",
            )
        )
    return spark.createDataFrame(data, CLEAN_SCHEMA)
