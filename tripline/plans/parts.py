"""Stored parts of the reports: totals and histograms of each landed file, which add up to any report.

A load writes them next to its clean rows. The reports then read them instead of the trips,
and still give exactly the same results: means follow from sums and counts, and medians
and late shares from how many trips have each speed or duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions.trip import pickup_hour, pickup_month
from tripline.operators.medians import median_and_late_from_histogram
from tripline.plans import reports
from tripline.plans.warehouse import StoredTable, Warehouse

HOURS, SPEEDS, DURATIONS = "hours", "speeds", "durations"
PARTS = StoredTable(
    "clean/report_parts",
    T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("part", T.StringType()),
            T.StructField("pickup_hour", T.IntegerType()),
            T.StructField("month", T.DateType()),
            T.StructField("pu_location_id", T.ShortType()),
            T.StructField("do_location_id", T.ShortType()),
            T.StructField("duration_min", T.DecimalType(8, 2)),
            T.StructField("avg_speed_mph", T.DecimalType(6, 2)),
            T.StructField("trips", T.LongType()),
            T.StructField("duration_sum", T.DecimalType(18, 2)),
            T.StructField("durations", T.LongType()),
            T.StructField("speed_sum", T.DecimalType(16, 2)),
            T.StructField("speeds", T.LongType()),
        ]
    ),
    "clean_load",
    partitioned=False,
)


def report_parts(trips: DataFrame) -> DataFrame:
    """The parts of all reports from clean trips, which are read once.

    ``part`` names what a row belongs to: totals by hour and month, speeds by pickup zone and
    hour, or durations by route. Keys of the other parts are null, and only totals have sums:
    histograms need none, and would move and store them for nearly every trip.
    """
    keys = {
        "pickup_hour": pickup_hour(F.col("pickup_ts")).cast("int"),
        "month": pickup_month(F.col("pickup_ts")),
        "pu_location_id": F.col("pu_location_id"),
        "do_location_id": F.col("do_location_id"),
        "duration_min": F.col("duration_min"),
        "avg_speed_mph": F.col("avg_speed_mph"),
    }
    values = keys | {"_duration": F.col("duration_min"), "_speed": F.col("avg_speed_mph")}
    used = {
        HOURS: ["pickup_hour", "month", "_duration", "_speed"],
        SPEEDS: ["pu_location_id", "pickup_hour", "avg_speed_mph"],
        DURATIONS: ["pu_location_id", "do_location_id", "duration_min"],
    }
    shares = [
        F.struct(F.lit(part).alias("part"), *[F.when(F.lit(name in names), value).alias(name) for name, value in values.items()])
        for part, names in used.items()
    ]
    return trips.select("source_file", F.inline(F.array(*shares))).groupBy("source_file", "part", *keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("_duration").alias("duration_sum"),
        F.count(F.coalesce("_duration", "duration_min")).alias("durations"),
        F.sum("_speed").alias("speed_sum"),
        F.count(F.coalesce("_speed", "avg_speed_mph")).alias("speeds"),
    )


def write_parts(wh: Warehouse, load: str, files: list[str]) -> None:
    """Store the parts of some files' clean rows under the same load as these rows."""
    wh.write(PARTS, report_parts(wh.rows_at(wh.CLEAN, [(load, f) for f in files])), sort=("part",), load=load)


def _of(parts: DataFrame, part: str) -> DataFrame:
    return parts.where(F.col("part") == part)


def _totals(parts: DataFrame, key: str) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("trips", "duration_sum", "durations", "speed_sum", "speeds")]
    return _of(parts, HOURS).groupBy(key).agg(*sums)


def hourly_profile(parts: DataFrame) -> DataFrame:
    return reports.hourly_profile_from_totals(_totals(parts, "pickup_hour"))


def monthly_trend(parts: DataFrame) -> DataFrame:
    return reports.monthly_trend_from_totals(_totals(parts, "month"))


def slowest_zones(parts: DataFrame, zones: DataFrame) -> DataFrame:
    speeds = _of(parts, SPEEDS).select("pu_location_id", "pickup_hour", "avg_speed_mph", F.col("speeds").alias("n"))
    return reports.slowest_zones_from_histogram(speeds, zones)


def unreliable_routes(parts: DataFrame, zones: DataFrame) -> DataFrame:
    keys = ["pu_location_id", "do_location_id"]
    durations = _of(parts, DURATIONS).groupBy(*keys, "duration_min").agg(F.sum("durations").alias("n"))
    stats = median_and_late_from_histogram(durations, keys, "duration_min", reports.LATE_FACTOR, reports.ROUTE_MIN_TRIPS)
    return reports.unreliable_routes_from_stats(stats, zones)
