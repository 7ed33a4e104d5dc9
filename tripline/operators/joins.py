"""Joins against the zone dimension. Spark broadcasts it while it is below its own size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pu_borough, pu_zone, do_borough, do_zone`` by two inner joins.

    A trip whose pickup or dropoff id has no zone row is dropped; a repeated
    zone id repeats the trip, as an inner join does.
    """
    z = zones.select("location_id", "borough", "zone")
    pu = z.select(
        F.col("location_id").alias("_pu_id"), F.col("borough").alias("pu_borough"), F.col("zone").alias("pu_zone")
    )
    do = z.select(
        F.col("location_id").alias("_do_id"), F.col("borough").alias("do_borough"), F.col("zone").alias("do_zone")
    )
    out = trips.join(pu, trips["pu_location_id"] == pu["_pu_id"], "inner")
    out = out.join(do, out["do_location_id"] == do["_do_id"], "inner")
    return out.drop("_pu_id", "_do_id")
