"""Physical plans: pruned, pushed-down scans, broadcast dimension joins, no Python."""

from __future__ import annotations

import os

from tests.test_loading import JAN, footers, month_rows
from tripline.plans import jobs
from tripline.plans.loading import process_files as load_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_broadcast_zones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for name in ("unreliable_routes", "slowest_zones", "trips_with_zones", "flag_late_trips"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, name
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    # Spark shortens long lists of filters in the text of a plan, and keeps them in no fixed order.
    limit = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = _plan(jobs.hourly_profile(spark, folder))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", limit)
    pushed = text.split("PushedFilters: [")[1].split("\n")[0]
    for column in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"):
        assert f"IsNotNull({column})" in pushed
    assert "LessThanOrEqual(PULocationID,265)" in pushed
    # The hourly profile never reads payment or fee columns.
    assert "fare_amount" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_load_filters_prune_partitions(spark, data_dir):
    from tripline.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "test")
    load_files(wh, [JAN], footers(spark, [JAN]), month_rows(spark, {JAN: 2}))
    plan = _plan(wh.raw().where("source_file = 'x'"))
    assert "PartitionFilters: [isnotnull(source_file" in plan


def test_cleaning_is_compiled(spark, data_dir):
    import contextlib
    import io
    import re

    from tripline.plans.tables import TripTables

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        TripTables(spark, os.path.join(data_dir, "sf0.01")).clean_trips().explain("codegen")
    # The JVM only interprets methods of more than 8,000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue()))) < 8000
