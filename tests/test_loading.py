"""Load scenarios: repeat, force, empty replacement, failures and restarts.

All trip rows and file names here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_frame, raw_row
from tripline.plans import loading
from tripline.plans.warehouse import Warehouse
from tripline.schemas import REQUIRED_SOURCE_COLUMNS

JAN, FEB, MAR = (f"yellow_tripdata_2024-0{m}.parquet" for m in (1, 2, 3))


def footers(spark, files, columns=None, delivery=1):
    cols = columns or REQUIRED_SOURCE_COLUMNS
    rows = [(f, delivery, i, c, "double") for f in files for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "source_file string, delivery int, position int, column_name string, physical_type string")


def month_rows(spark, spec: dict[str, int], bad: dict[str, int] | None = None):
    rows = []
    for f, n in spec.items():
        rows += [raw_row(seconds=600 + i, source_file=f) for i in range(n)]
    for f, n in (bad or {}).items():
        rows += [raw_row(seconds=5, source_file=f) for _ in range(n)]
    return raw_frame(spark, rows, with_position=True)


def zones(spark):
    return spark.createDataFrame([(1, "B", "A", "x"), (2, "B", "C", "x")], "location_id smallint, borough string, zone string, service_zone string")


def state(wh):
    return {r.source_file: (r.status, r.row_count, r.raw_rows, r.clean_rows) for r in loading.file_state(wh).collect()}


def test_load_twice_skips_raw_and_rebuilds_same_clean(spark):
    wh = Warehouse.fresh(spark, "test")
    rows = month_rows(spark, {JAN: 5, FEB: 3})
    fo = footers(spark, [JAN, FEB])
    first = loading.process_files(wh, [JAN, FEB], fo, rows)
    ids1 = sorted(r.trip_id for r in wh.clean().collect())
    second = loading.process_files(wh, [JAN, FEB], fo, rows)
    assert first.loaded == [JAN, FEB] and second.loaded == [] and second.skipped == [JAN, FEB]
    assert sorted(r.trip_id for r in wh.clean().collect()) == ids1
    assert state(wh) == {JAN: ("completed", 5, 5, 5), FEB: ("completed", 3, 3, 3)}


def test_force_with_changed_file_touches_only_it(spark):
    wh = Warehouse.fresh(spark, "test")
    fo = footers(spark, [JAN, FEB])
    loading.process_files(wh, [JAN, FEB], fo, month_rows(spark, {JAN: 5, FEB: 3}))
    feb_before = sorted(map(tuple, wh.clean().where(F.col("source_file") == FEB).collect()))
    loading.process_files(wh, [JAN], fo, month_rows(spark, {JAN: 2}, bad={JAN: 1}), force=True)
    assert state(wh) == {JAN: ("completed", 3, 3, 2), FEB: ("completed", 3, 3, 3)}
    assert sorted(map(tuple, wh.clean().where(F.col("source_file") == FEB).collect())) == feb_before


def test_forced_file_failing_every_gate_ends_with_no_clean_rows(spark):
    wh = Warehouse.fresh(spark, "test")
    fo = footers(spark, [JAN])
    loading.process_files(wh, [JAN], fo, month_rows(spark, {JAN: 4}))
    loading.process_files(wh, [JAN], fo, month_rows(spark, {}, bad={JAN: 2}), force=True)
    assert state(wh) == {JAN: ("completed", 2, 2, 0)}


def test_failed_write_keeps_old_rows_and_marks_failed(spark):
    wh = Warehouse.fresh(spark, "test")
    fo = footers(spark, [JAN])
    loading.process_files(wh, [JAN], fo, month_rows(spark, {JAN: 4}))

    def fail(stage):
        if stage == "in_progress":
            raise RuntimeError("disk full")

    with pytest.raises(RuntimeError):
        loading.process_files(wh, [JAN], fo, month_rows(spark, {JAN: 9}), force=True, interrupt=fail)
    assert state(wh) == {JAN: ("failed", 4, 4, 4)}
    loading.process_files(wh, [JAN], fo, month_rows(spark, {JAN: 9}))
    assert state(wh) == {JAN: ("completed", 9, 9, 9)}


def test_first_load_failure_leaves_no_registry_row(spark):
    wh = Warehouse.fresh(spark, "test")
    fo = footers(spark, [JAN], columns=[c for c in REQUIRED_SOURCE_COLUMNS if c != "VendorID"] + ["vendorid"])
    out = loading.process_files(wh, [JAN], fo, month_rows(spark, {JAN: 3}))
    assert JAN in out.failed and wh.registry().count() == 0 and wh.raw().count() == 0


def test_backfill_stops_at_first_failure(spark):
    wh = Warehouse.fresh(spark, "test")
    landed = spark.createDataFrame(
        [(f, 1, f[16:23]) for f in (JAN, FEB, MAR)], "source_file string, delivery int, trip_month string"
    )
    good = footers(spark, [JAN, MAR])
    bad = footers(spark, [FEB], columns=[c for c in REQUIRED_SOURCE_COLUMNS if c != "RatecodeID"])
    out = loading.backfill_months(wh, landed, good.unionByName(bad), month_rows(spark, {JAN: 2, FEB: 2, MAR: 2}), zones(spark))
    assert out.failed.keys() == {FEB} and out.not_attempted == [MAR]
    assert state(wh) == {JAN: ("completed", 2, 2, 2)}


def test_clean_blocking_value_keeps_raw_and_marks_failed(spark):
    wh = Warehouse.fresh(spark, "test")
    rows = raw_frame(spark, [raw_row(source_file=JAN), raw_row(source_file=JAN, vendor=40000)], with_position=True)
    out = loading.process_files(wh, [JAN], footers(spark, [JAN]), rows)
    assert JAN in out.failed
    assert state(wh) == {JAN: ("failed", 2, 2, 0)}


@pytest.mark.parametrize("stage", ["zones_loaded", "in_progress", "raw_written", "registry_completed", "clean_written"])
def test_restart_after_crash_equals_one_run(spark, stage):
    landed = spark.createDataFrame([(f, 1, f[16:23]) for f in (JAN, FEB)], "source_file string, delivery int, trip_month string")
    fo = footers(spark, [JAN, FEB])
    rows = month_rows(spark, {JAN: 3, FEB: 2}, bad={FEB: 1})
    ref = Warehouse.fresh(spark, "test")
    loading.backfill_months(ref, landed, fo, rows, zones(spark))

    def crash(s):
        if s == stage:
            raise loading.SimulatedCrash(s)

    wh = Warehouse.fresh(spark, "test")
    with pytest.raises(loading.SimulatedCrash):
        loading.backfill_months(wh, landed, fo, rows, zones(spark), interrupt=crash)
    loading.backfill_months(wh, landed, fo, rows, zones(spark))
    assert state(wh) == state(ref)
    assert sorted(map(tuple, wh.clean().collect())) == sorted(map(tuple, ref.clean().collect()))
    assert wh.zones().count() == 2


def test_registry_pending(spark):
    wh = Warehouse.fresh(spark, "test")
    wh.append_registry(wh.state_rows([(JAN, "completed", 1, None, None), (FEB, "failed", 1, None, None), (MAR, "in_progress", None, None, None)]))
    cands = spark.createDataFrame([(JAN,), (FEB,), (MAR,), ("yellow_tripdata_2024-04.parquet",)], "source_file string")
    got = {r.source_file for r in loading.registry_pending(cands, wh.registry()).collect()}
    assert got == {FEB, MAR, "yellow_tripdata_2024-04.parquet"}
    assert loading.registry_pending(cands, wh.registry(), force=True).count() == 4


def test_zones_load_once_and_reject_repeats(spark):
    wh = Warehouse.fresh(spark, "test")
    loading.load_zones_once(wh, zones(spark))
    other = spark.createDataFrame([(9, "Q", "Q", "x")], "location_id smallint, borough string, zone string, service_zone string")
    assert sorted(r.location_id for r in loading.load_zones_once(wh, other).collect()) == [1, 2]
    wh2 = Warehouse.fresh(spark, "test")
    with pytest.raises(loading.LoadError):
        loading.load_zones_once(wh2, zones(spark).unionByName(zones(spark)))
    assert wh2.zones().count() == 0


def test_reopening_a_warehouse_sees_earlier_partitions(spark):
    wh = Warehouse.fresh(spark, "test")
    loading.process_files(wh, [JAN], footers(spark, [JAN]), month_rows(spark, {JAN: 3}))
    again = Warehouse(spark, wh.root, namespace=wh.raw_db[: -len("_raw")] + "_again")
    assert again.raw().count() == 3 and again.clean().count() == 3
    assert again.registry().count() == 1


def test_failure_after_raw_commit_marks_new_file_failed(spark):
    wh = Warehouse.fresh(spark, "test")

    def fail(stage):
        if stage == "registry_completed":
            raise RuntimeError("executor lost for good")

    with pytest.raises(RuntimeError):
        loading.process_files(wh, [JAN], footers(spark, [JAN]), month_rows(spark, {JAN: 3}), interrupt=fail)
    assert state(wh) == {JAN: ("failed", 3, 3, 0)}
    loading.process_files(wh, [JAN], footers(spark, [JAN]), month_rows(spark, {JAN: 3}))
    assert state(wh) == {JAN: ("completed", 3, 3, 3)}


def test_empty_landed_file_loads_as_empty_partitions(spark):
    wh = Warehouse.fresh(spark, "test")
    fo = footers(spark, [JAN])
    out = loading.process_files(wh, [JAN], fo, month_rows(spark, {}))
    assert out.ok and out.loaded == [JAN]
    assert state(wh) == {JAN: ("completed", 0, 0, 0)}


def test_backfill_rerun_on_landing_tables_is_identical(spark, data_dir):
    import os

    from tripline.plans.tables import TripTables

    t = TripTables(spark, os.path.join(data_dir, "sf0.01"))
    wh = Warehouse.fresh(spark, "test")
    args = (t.landed_files(), t.file_columns(), t.raw_trips_positioned(), t.zones())
    first = loading.backfill_months(wh, *args)
    reg1 = sorted((r.source_file, r.status, r.row_count) for r in wh.registry().collect())
    cols = ("trip_id", "source_file", "duration_min", "avg_speed_mph")
    snapshot = sorted(map(tuple, wh.clean().select(*cols).collect()))
    second = loading.backfill_months(wh, *args)
    assert first.loaded and second.loaded == [] and second.skipped == first.loaded
    assert sorted((r.source_file, r.status, r.row_count) for r in wh.registry().collect()) == reg1
    # Read the table again: a frame built before a rewrite lists old files.
    assert sorted(map(tuple, wh.clean().select(*cols).collect())) == snapshot
    assert second.failed.keys() == first.failed.keys()


def test_repeated_trip_ids_stop_the_clean_write(spark):
    from pyspark.sql import functions as F

    from tripline.operators.constraints import trip_violations
    from tripline.plans.loading import LoadError, _refuse_violations

    row = "1L trip_id, timestamp'2024-01-01' pickup_ts, timestamp'2024-01-02' dropoff_ts, 5.0 duration_min, 1.0 trip_distance_mi, 1 pu_location_id, 2 do_location_id, 'f' source_file"
    good = spark.sql(f"select {row}")
    _refuse_violations(good)
    assert {r.rule: r.violations for r in trip_violations(good.union(good)).where(F.col("violations") > 0).collect()} == {"trip_id_repeated": 2}
    with pytest.raises(LoadError, match="trip_id_repeated"):
        _refuse_violations(good.union(good))


def test_file_numbers_tell_names_apart(spark):
    from tripline.functions.trip import file_key

    names = ["2024-01", "2024-01_000", "2024-01_001", "2024-01_1000", "2024-02", "2024-01_01"]
    rows = spark.createDataFrame([(f"yellow_tripdata_{n}.parquet",) for n in names] + [("green_tripdata_2024-01.parquet",)], "f string")
    keys = [r[0] for r in rows.select(file_key(rows.f)).collect()]
    assert len(set(keys[:5])) == 5 and None not in keys[:5] and keys[5:] == [None, None]
