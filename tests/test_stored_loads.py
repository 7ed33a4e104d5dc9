"""What readers see of a load at each moment, and reports from stored parts. All trip rows are made up for the tests."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.test_loading import FEB, JAN, footers, month_rows, state
from tripline.operators.constraints import broken_rules_by_file
from tripline.plans import loading
from tripline.plans.parts import PARTS
from tripline.plans.tables import TripTables
from tripline.plans.warehouse import Warehouse
from tripline.sources.landed import with_source_row


def test_readers_see_old_rows_until_the_switch_and_all_new_ones_after(spark):
    wh = Warehouse.fresh(spark, "test")
    described = footers(spark, [JAN])
    loading.process_files(wh, [JAN], described, month_rows(spark, {JAN: 4}))
    began_before = wh.clean()
    seen = {}

    def look(stage):
        seen[stage] = (wh.raw().count(), wh.clean().count())
        if stage == "registry_completed":
            raise loading.SimulatedCrash(stage)

    with pytest.raises(loading.SimulatedCrash):
        loading.process_files(wh, [JAN], described, month_rows(spark, {JAN: 7}), force=True, interrupt=look)
    assert seen == {"in_progress": (4, 4), "raw_written": (4, 4), "registry_completed": (7, 4)}
    loading.process_files(wh, [JAN], described, month_rows(spark, {JAN: 7}))
    assert wh.clean().count() == 7 and began_before.count() == 4
    # Replaced rows, and those of the load that crashed, are listed for removal.
    assert len(wh.unused_loads()) == 3
    wh.publish()
    assert spark.sql(f"select count(*) from {wh.clean_db}.trips where source_file = '{JAN}'").first()[0] == 7


def test_a_load_moves_whole_trips_only_once(spark, data_dir, monkeypatch):
    t = TripTables(spark, os.path.join(data_dir, "sf0.01"))
    wh = Warehouse.fresh(spark, "test")
    plans, store = {}, DataFrameWriter.parquet

    def watched(self, path, *args, **kwargs):
        plans[path.removeprefix(f"{wh.root}/").split("/load=")[0]] = self._df._jdf.queryExecution().executedPlan().toString()
        store(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    files = loading.ordered_files(t.landed_files())[:2]
    loading.process_files(wh, files, t.file_columns().where("delivery = 1"), t.raw_trips_positioned())
    moves = {table.folder: re.findall(r"[- ]Exchange .*", plans[table.folder]) for table in (wh.RAW, wh.CLEAN, PARTS)}
    # Raw rows move to be numbered, next to counts for each file; parts move to be added up.
    assert sum("REPARTITION_BY_COL" in move for move in moves[wh.RAW.folder]) == 1
    assert not any("REBALANCE" in move for found in moves.values() for move in found)
    assert len(moves[wh.CLEAN.folder]) == 0 and len(moves[PARTS.folder]) == 1


def test_only_totals_store_sums(spark):
    wh = Warehouse.fresh(spark, "test")
    loading.process_files(wh, [JAN], footers(spark, [JAN]), month_rows(spark, {JAN: 4}))
    stored = wh.current(PARTS).groupBy("part").agg(F.sum("trips"), F.count("duration_sum") > 0, F.count("speed_sum") > 0)
    assert {tuple(r) for r in stored.collect()} == {("hours", 4, True, True), ("speeds", 4, False, False), ("durations", 4, False, False)}


def test_numbering_moves_trips_with_two_more_columns(spark):
    rows = spark.range(5).selectExpr("id", "'a' source_file")
    gathered = with_source_row(rows)._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    moved = re.search(r"Project \[(.*)\]", gathered)[1]
    assert len(re.findall(r" AS _\w+", moved)) == 2 and "_bucket#" not in re.sub(r"[^,]* AS ", "", moved)


def test_repeated_ids_are_found_without_moving_all_ids(spark):
    wh = Warehouse.fresh(spark, "test")
    loading.process_files(wh, [JAN], footers(spark, [JAN]), month_rows(spark, {JAN: 4}))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = broken_rules_by_file(wh.clean().union(wh.clean().limit(1)))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [(JAN, "trip_id_repeated", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [_bucket" in plan and "SortMergeJoin [_bucket" not in plan


def test_two_writers_leave_one_history(spark):
    wh = Warehouse.fresh(spark, "test")
    other = Warehouse(spark, wh.root, namespace=wh.raw_db[: -len("_raw")])
    described = footers(spark, [JAN, FEB])

    def meanwhile(stage):
        if stage == "raw_written":
            loading.process_files(other, [JAN, FEB], described, month_rows(spark, {JAN: 5, FEB: 2}))

    loading.process_files(wh, [JAN], described, month_rows(spark, {JAN: 3}), interrupt=meanwhile)
    assert state(wh) == state(other) == {JAN: ("completed", 3, 3, 3), FEB: ("completed", 2, 2, 2)}


def test_clean_rows_are_sorted_so_that_a_time_range_skips_row_groups(spark, data_dir):
    import pyarrow.parquet as pq

    t = TripTables(spark, os.path.join(data_dir, "sf0.01"))
    wh = Warehouse.fresh(spark, "test")
    file = loading.ordered_files(t.landed_files())[0]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.size", "20000")
    conf.set("parquet.page.size.row.check.min", "100")
    conf.set("parquet.block.size.row.check.min", "100")
    try:
        loading.process_files(wh, [file], t.file_columns().where("delivery = 1"), t.raw_trips_positioned())
    finally:
        for key in ("parquet.block.size", "parquet.page.size.row.check.min", "parquet.block.size.row.check.min"):
            conf.unset(key)
    paths = [p.removeprefix("file://") for p in wh.clean().inputFiles()]
    groups = []
    for path in paths:
        meta = pq.ParquetFile(path).metadata
        at = next(i for i in range(meta.num_columns) if meta.row_group(0).column(i).path_in_schema == "pickup_ts")
        groups += [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
    middle = sorted(g.min for g in groups)[len(groups) // 2]
    assert len(groups) > 3 and sum(g.min <= middle <= g.max for g in groups) <= 2
