"""Quality gates of the raw -> clean step, and the cleaning projection.

Gates test unrounded raw values and are ANDed; a NULL in any tested column
fails the row. Gates are plain conditions, so that a filter on them reaches the
Parquet scan; ``rejected_trips`` counts NULL as false, so each raw row lands either
there or in ``clean_trips``. Rejected rows are not deleted anywhere; they stay
in the raw layer and ``rejected_trips`` shows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.numeric import money_decimal, round_double, to_smallint, to_smallint_rounded
from tripline.functions.trip import duration_micros, duration_minutes, rounded_speed_mph, speed_mph

# Gate limits, as the cleaning rules state them.
MIN_SECONDS = 60
MAX_SECONDS = 4 * 3600
MAX_MILES = 100.0
MIN_LOCATION = 1
MAX_LOCATION = 265
MAX_MPH = 90.0


def _pu() -> Column:
    return F.col("tpep_pickup_datetime")


def _do() -> Column:
    return F.col("tpep_dropoff_datetime")


def _micros() -> Column:
    return duration_micros(_pu(), _do())


def timestamps_present() -> Column:
    return _pu().isNotNull() & _do().isNotNull()


def time_order() -> Column:
    return _do() > _pu()


def duration_in_range(min_seconds: int = MIN_SECONDS, max_seconds: int = MAX_SECONDS) -> Column:
    m = _micros()
    return (m >= min_seconds * 1_000_000) & (m <= max_seconds * 1_000_000)


def distance_in_range(max_miles: float = MAX_MILES) -> Column:
    d = F.col("trip_distance")
    return (d > 0) & (d < max_miles) & ~F.isnan(d)


def locations_in_range(lo: int = MIN_LOCATION, hi: int = MAX_LOCATION) -> Column:
    return F.col("pu_location_id").between(lo, hi) & F.col("do_location_id").between(lo, hi)


def total_not_negative() -> Column:
    t = F.col("total_amount")
    return (t >= 0) & ~F.isnan(t)


def speed_below(max_mph: float = MAX_MPH) -> Column:
    s = speed_mph(F.col("trip_distance"), _micros())
    return (s < max_mph) & ~F.isnan(s)


def all_gates() -> Column:
    """True exactly when a raw row passes every gate; NULL or false when it fails one."""
    return (
        timestamps_present()
        & time_order()
        & duration_in_range()
        & distance_in_range()
        & locations_in_range()
        & total_not_negative()
        & speed_below()
    )


GATES = {
    "timestamps_present": timestamps_present,
    "time_order": time_order,
    "duration": duration_in_range,
    "distance": distance_in_range,
    "locations": locations_in_range,
    "total_amount": total_not_negative,
    "speed": speed_below,
}


def apply_gate(raw: DataFrame, name: str) -> DataFrame:
    """Raw rows passing one named gate, unchanged."""
    return raw.where(GATES[name]())


def clean_projection(keep: tuple[str, ...] = ()) -> list[Column]:
    """Typed, rounded clean columns computed from one raw row."""
    m = _micros()
    d = F.col("trip_distance")
    return [
        to_smallint(F.col("vendor_id"), "vendor_id").alias("vendor_id"),
        _pu().alias("pickup_ts"),
        _do().alias("dropoff_ts"),
        duration_minutes(m).alias("duration_min"),
        to_smallint_rounded(F.nullif(F.col("passenger_count"), F.lit(0.0)), "passenger_count").alias(
            "passenger_count"
        ),
        round_double(d, 2, 8).alias("trip_distance_mi"),
        to_smallint(F.col("pu_location_id"), "pu_location_id").alias("pu_location_id"),
        to_smallint(F.col("do_location_id"), "do_location_id").alias("do_location_id"),
        to_smallint(F.col("payment_type"), "payment_type").alias("payment_type"),
        money_decimal(F.col("fare_amount"), "fare_amount").alias("fare_amount"),
        money_decimal(F.col("tip_amount"), "tip_amount").alias("tip_amount"),
        money_decimal(F.col("total_amount"), "total_amount").alias("total_amount"),
        rounded_speed_mph(d, m).alias("avg_speed_mph"),
        F.col("source_file"),
    ] + [F.col(k) for k in keep]


def clean_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows passing every gate, typed and rounded; repeated rows all stay.

    One narrow stage (filter + project, no shuffle). ``duration_min`` is the
    exact duration in minutes; ``avg_speed_mph`` is miles over hours; both,
    the distance and the money columns are rounded half away from zero to 2
    places. Zero passengers become NULL; ids narrow to SMALLINT and an
    out-of-range value fails the query.
    """
    return raw.where(all_gates()).select(*clean_projection(keep))


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows failing at least one gate, unchanged, repeats kept."""
    return raw.where(~F.coalesce(all_gates(), F.lit(False)))
