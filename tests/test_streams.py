"""Streaming jobs end as their batch equivalents and survive restarts."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile
import uuid

from pyspark.sql import functions as F

from tripline.plans import jobs, loading
from tripline.plans.tables import TripTables
from tripline.plans.warehouse import Warehouse, checkpoint_root
from tripline.sources.landed import conform_raw_rows
from tripline.streaming.clean_stream import start_clean_trips_stream
from tripline.streaming.delivery_stream import delivery_state, process_deliveries, start_delivery_stream


def test_clean_stream_equals_batch_and_restart_repeats_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = TripTables(spark, folder)
    landing = tempfile.mkdtemp(prefix="landing-")
    src = os.path.join(landing, "part-0.parquet")
    shutil.copy(t.path("taxi_trips"), src)
    base = f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    schema = t.table("taxi_trips").schema
    start_clean_trips_stream(spark, landing, schema, f"{base}/out", f"{base}/ckpt").awaitTermination()
    first = spark.read.parquet(f"{base}/out")
    batch = t.clean_trips()
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    # Restart from the checkpoint with nothing new: no row is repeated.
    start_clean_trips_stream(spark, landing, schema, f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{base}/out").count() == batch.count()
    # A newly landed copy of the file is cleaned once more, and only once.
    shutil.copy(t.path("taxi_trips"), os.path.join(landing, "part-1.parquet"))
    start_clean_trips_stream(spark, landing, schema, f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{base}/out").count() == 2 * batch.count()


def test_delivery_stream_replaces_with_later_deliveries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.source_file: r for r in jobs.ingest_file_stream(spark, folder).collect()}
    t = TripTables(spark, folder)
    landed = t.landed_files().collect()
    assert set(got) == {r.source_file for r in landed}
    second = {r.source_file for r in landed if r.delivery == 2}
    corr = {r.source_file: r["count"] for r in t.table("trip_corrections").groupBy("source_file").count().collect()}
    for f in second:
        assert got[f].last_delivery == 2 and got[f].raw_rows == corr[f] and got[f].status == "completed"
    failed = [f for f, r in got.items() if r.status == "failed"]
    assert failed and all(got[f].last_delivery is None and got[f].raw_rows == 0 for f in failed)


def test_delivery_stream_restart_repeats_no_delivery(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark, "test")
    loading.load_zones_once(wh, t.zones())
    ckpt = f"{wh.root}/_ckpt"
    args = (wh, t.stream_path("landed_files"), t.file_columns, t.delivery_rows, ckpt)
    start_delivery_stream(*args).awaitTermination()
    before = sorted(map(tuple, delivery_state(wh).collect()))
    n_log = spark.table(wh.delivery_table).count()
    start_delivery_stream(*args).awaitTermination()
    assert sorted(map(tuple, delivery_state(wh).collect())) == before
    assert spark.table(wh.delivery_table).count() == n_log


def _log(spark, rows):
    schema = "source_file string, delivery int, landed_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_streams_read_tables_of_many_files(spark, data_dir, tmp_path):
    source = TripTables(spark, os.path.join(data_dir, "sf0.001"))
    for name in ("taxi_trips", "trip_corrections", "taxi_zones", "landed_files", "file_columns"):
        source.table(name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    many = jobs.clean_trips_stream(spark, str(tmp_path))
    assert many.count() == source.clean_trips().count() > 0
    streamed = jobs.ingest_file_stream(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, jobs.ingest_file_stream(spark, source.folder).collect()))


def test_choosing_deliveries_moves_no_trips(spark, data_dir, monkeypatch):
    t = TripTables(spark, os.path.join(data_dir, "sf0.001"))
    file = t.table("trip_corrections").first().source_file
    plans, load = [], loading.process_files

    def watched(wh, files, footers, rows, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return load(wh, files, footers, rows, **kwargs)

    monkeypatch.setattr(loading, "process_files", watched)
    rows = t.table("trip_corrections").select("*", F.lit(2).alias("delivery"), F.monotonically_increasing_id().alias("source_row"))
    rows = conform_raw_rows(rows, keep=("delivery", "source_row"))
    batch = _log(spark, [(file, 2, datetime.datetime(2026, 1, 5))])
    process_deliveries(Warehouse.fresh(spark, "test"), batch, t.file_columns(), rows)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_late_and_undescribed_deliveries_keep_newer_rows(spark, data_dir):
    t = TripTables(spark, os.path.join(data_dir, "sf0.01"))
    wh = Warehouse.fresh(spark, "test")
    file = t.table("trip_corrections").orderBy("source_file").first().source_file
    day = lambda n: datetime.datetime(2026, 1, n)
    apply = lambda delivery, landed, batch, footers: process_deliveries(
        wh, _log(spark, [(file, delivery, day(landed))]), footers, t.delivery_rows(), batch
    )
    apply(2, 5, 0, t.file_columns())
    stored = wh.raw().where(F.col("source_file") == file).count()
    assert stored == t.table("trip_corrections").where(F.col("source_file") == file).count() > 0
    apply(1, 4, 1, t.file_columns())  # an older delivery that arrives late
    apply(3, 6, 2, t.file_columns())  # a delivery without a footer
    assert wh.raw().where(F.col("source_file") == file).count() == stored
    state = {r.source_file: r for r in delivery_state(wh).collect()}[file]
    assert (state.last_delivery, state.status) == (2, "failed")
