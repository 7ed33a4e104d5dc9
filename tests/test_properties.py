"""Properties over the sf0.01 landing tables: ids, constraints, invariance."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripline.operators.constraints import check_constraints
from tripline.plans import jobs
from tripline.plans.tables import TripTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return TripTables(spark, os.path.join(data_dir, "sf0.01"))


def test_trip_ids_unique_and_stable_across_partitioning(spark, tables):
    a = tables.clean_trips_with_ids().select("trip_id", "source_file", "pickup_ts", "duration_min")
    b = tables.clean_trips_with_ids().repartition(13, "pu_location_id").select(
        "trip_id", "source_file", "pickup_ts", "duration_min"
    )
    assert a.count() == a.select("trip_id").distinct().count()
    assert a.where(F.col("trip_id").isNull()).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trip_ids_of_one_file_do_not_depend_on_other_files(spark, tables):
    full = tables.clean_trips_with_ids()
    f = full.select("source_file").first()[0]
    only = tables.raw_trips_positioned().where(F.col("source_file") == f)
    from tripline.operators.constraints import assign_trip_id
    from tripline.operators.gates import clean_trips
    from tripline.schemas import SOURCE_ROW

    alone = assign_trip_id(clean_trips(only, keep=(SOURCE_ROW,)))
    assert full.where(F.col("source_file") == f).select("trip_id").exceptAll(alone.select("trip_id")).count() == 0


def test_check_constraints_matches_brute_force(spark, tables):
    got = {r.rule: r.violations for r in jobs.check_constraints(spark, tables.folder).collect()}
    clean = tables.clean_trips_with_ids().toPandas()
    zones = tables.zones().toPandas()
    assert got["trip_id_repeated"] == int(clean["trip_id"].duplicated(keep=False).sum())
    assert got["pickup_ts_null"] == int(clean["pickup_ts"].isna().sum())
    assert got["duration_not_positive"] == int((clean["duration_min"].isna() | (clean["duration_min"] <= 0)).sum())
    dup = zones["location_id"].dropna().duplicated(keep=False).sum()
    assert got["location_id_repeated"] == int(dup)
    assert got["location_id_null"] == int(zones["location_id"].isna().sum())
    assert len(got) == 12


def test_check_constraints_counts_planted_violations(spark):
    from decimal import Decimal

    from tripline.operators.constraints import MONEY_FLAG
    from tripline.schemas import CLEAN_SCHEMA

    # Made-up rows: two share a trip id, one has no pickup, one a non-finite raw fare.
    rows = [
        (1, None, None, None, Decimal("1.00"), None, Decimal("1.00"), 1, 2, 1, None, None, None, None, "f", False),
        (1, None, None, None, Decimal("0.00"), None, Decimal("1.00"), 1, 2, 1, None, None, None, None, "f", True),
        (2, None, None, None, Decimal("2.00"), None, None, 1, 2, 1, None, None, None, None, "f", False),
    ]
    schema = "trip_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields) + f", {MONEY_FLAG} boolean"
    trips = spark.createDataFrame(rows, schema)
    zones = spark.createDataFrame([(1, "a", "b", "c"), (1, "a", "b", "c"), (None, "x", "y", "z")], "location_id smallint, borough string, zone string, service_zone string")
    got = {r.rule: r.violations for r in check_constraints(trips, zones).collect()}
    assert got["trip_id_repeated"] == 2 and got["pickup_ts_null"] == 3 and got["duration_not_positive"] == 1
    assert got["distance_null"] == 1 and got["money_not_finite"] == 1
    assert got["location_id_repeated"] == 2 and got["location_id_null"] == 1


def test_route_volume_matches_pandas(spark, tables):
    got = jobs.route_volume(spark, tables.folder).toPandas()
    clean = tables.clean_trips().select("pu_location_id", "do_location_id").toPandas()
    exp = clean.groupby(["pu_location_id", "do_location_id"]).size().reset_index(name="trips")
    m = got.merge(exp, on=["pu_location_id", "do_location_id"], suffixes=("", "_e"))
    assert len(m) == len(got) == len(exp) and (m["trips"] == m["trips_e"]).all()


def test_approx_route_median_within_rank_bound(spark, tables):
    got = jobs.unreliable_routes_approx(spark, tables.folder).toPandas()
    clean = tables.clean_trips().select("pu_location_id", "do_location_id", "duration_min").toPandas()
    clean["d"] = clean["duration_min"].astype(float)
    for _, r in got.iterrows():
        d = clean[(clean.pu_location_id == r.pu_location_id) & (clean.do_location_id == r.do_location_id)]["d"]
        n = len(d)
        assert n == r.trips and n >= 200
        assert r.approx_median in set(d)
        below, at = (d < r.approx_median).sum(), (d == r.approx_median).sum()
        # Some position holding the value lies within 1% of n of the middle.
        assert below - 0.01 * n <= n / 2 <= below + at + 0.01 * n
        assert abs(r.late_share - (d > 1.25 * r.approx_median).mean()) < 1e-12


def test_approx_slowest_zones_close_to_exact(spark, tables):
    exact = jobs.zone_hour_median_speed(spark, tables.folder).toPandas()
    approx = jobs.slowest_zones_approx(spark, tables.folder).toPandas()
    m = approx.merge(exact, on=["pickup_hour", "borough", "zone"], suffixes=("_a", "_e"))
    assert len(m) == len(approx) > 0
    assert (m["trips_a"] == m["trips_e"]).all()
    assert (abs(m["median_speed_mph_a"].astype(float) - m["median_speed_mph_e"]) < 1.0).all()


def test_flag_late_trips_consistent_with_late_share(spark, tables):
    flags = jobs.flag_late_trips(spark, tables.folder)
    share = jobs.route_late_share(spark, tables.folder).toPandas()
    per = flags.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("late")
    ).toPandas()
    m = per.merge(share, on=["pu_location_id", "do_location_id"])
    assert len(m) == len(share) == len(per)
    assert (m["n"] == m["trips"]).all() and (m["late"] == m["late_trips"]).all()


def test_file_row_counts_reconcile(spark, tables):
    counts = jobs.file_row_counts(spark, tables.folder).toPandas()
    raw = tables.raw_trips().groupBy("source_file").count().toPandas()
    m = counts.merge(raw, on="source_file")
    assert len(m) == len(raw) and (m["raw_rows"] == m["count"]).all()
    assert (m["raw_rows"] == m["clean_rows"] + m["rejected_rows"]).all()
    assert int(counts["clean_rows"].sum()) == tables.clean_trips().count()
