"""Cleaning gates and derived columns at their boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_frame, raw_row
from tripline.operators.gates import clean_trips, rejected_trips

D = Decimal

# (seconds, miles, kept, duration_min, trip_distance_mi, avg_speed_mph)
BOUNDARIES = [
    (600, 2, True, "10.00", "2.00", "12.00"),
    (-60, 2, False, None, None, None),
    (0, 2, False, None, None, None),
    (59.999999, 0.5, False, None, None, None),
    (60, 0.5, True, "1.00", "0.50", "30.00"),
    (60.3, 0.5, True, "1.01", "0.50", "29.85"),
    (14400, 2, True, "240.00", "2.00", "0.50"),
    (14400.5, 2, False, None, None, None),
    (600, 0, False, None, None, None),
    (600, 0.004, True, "10.00", "0.00", "0.02"),
    (3600, 1.005, True, "60.00", "1.01", "1.01"),
    (7200, 99.99, True, "120.00", "99.99", "50.00"),
    (7200, 100, False, None, None, None),
    (1800, 45, False, None, None, None),
    (3600, 89.996, True, "60.00", "90.00", "90.00"),
]


@pytest.mark.parametrize("seconds,miles,kept,minutes,dist,speed", BOUNDARIES)
def test_gate_boundaries(spark, seconds, miles, kept, minutes, dist, speed):
    out = clean_trips(raw_frame(spark, [raw_row(seconds=seconds, miles=miles)])).collect()
    assert len(out) == (1 if kept else 0)
    if kept:
        r = out[0]
        assert (r.duration_min, r.trip_distance_mi, r.avg_speed_mph) == (D(minutes), D(dist), D(speed))


@pytest.mark.parametrize(
    "change,kept",
    [
        ({"pickup": None}, False),
        ({"miles": None}, False),
        ({"pu": None}, False),
        ({"do": None}, False),
        ({"total": None}, False),
        ({"pu": 0}, False),
        ({"do": 266}, False),
        ({"pu": 265, "do": 265}, True),
        ({"total": -0.01}, False),
        ({"total": float("nan")}, False),
        ({"total": 0.0}, True),
        ({"fare": -5.0}, True),
        ({"miles": float("nan")}, False),
    ],
)
def test_other_gates(spark, change, kept):
    row = raw_row(**change)
    if change.get("pickup", 1) is None:
        row["tpep_dropoff_datetime"] = dt.datetime(2024, 1, 15, 8, 10)
    assert clean_trips(raw_frame(spark, [row])).count() == (1 if kept else 0)


def test_passenger_rounding(spark):
    rows = [raw_row(passengers=p) for p in (None, 0.0, 0.4, 1.5, 2.5)]
    out = [r.passenger_count for r in clean_trips(raw_frame(spark, rows)).collect()]
    assert sorted(out, key=lambda v: (v is not None, v)) == [None, None, 0, 2, 2]


def test_money_rounds_half_away_after_fifteen_digits(spark):
    rows = [raw_row(fare=f) for f in ((0.01 + 0.06) / 2, 1.005, -1.005, 2.675)]
    got = sorted(r.fare_amount for r in clean_trips(raw_frame(spark, rows)).collect())
    assert got == sorted([D("0.04"), D("1.01"), D("-1.01"), D("2.68")])


def test_vendor_out_of_smallint_range_fails(spark):
    with pytest.raises(Exception, match="out of smallint range"):
        clean_trips(raw_frame(spark, [raw_row(vendor=40000)])).collect()


def test_duration_is_wall_clock_across_dst(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = raw_row(pickup=dt.datetime(2024, 3, 10, 1, 50), dropoff=dt.datetime(2024, 3, 10, 3, 10), miles=5.0)
        r = clean_trips(raw_frame(spark, [row])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert r.duration_min == D("80.00")


def test_stray_year_and_duplicates_are_kept(spark):
    old = raw_row(pickup=dt.datetime(2009, 5, 1, 12, 0))
    rows = [old, raw_row(), raw_row()]
    out = clean_trips(raw_frame(spark, rows))
    assert out.count() == 3
    assert out.where(F.year("pickup_ts") == 2009).count() == 1


def test_clean_and_rejected_split_raw_exactly(spark):
    rows = [raw_row(seconds=s, miles=m) for s, m, *_ in BOUNDARIES] + [raw_row(total=None), raw_row(pickup=None)]
    raw = raw_frame(spark, rows)
    assert clean_trips(raw).count() + rejected_trips(raw).count() == raw.count()
