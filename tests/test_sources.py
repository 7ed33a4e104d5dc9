"""Landed-file reading, zone typing and the footer audit (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pandas as pd
from pyspark.sql import functions as F

from tripline.schemas import CSV_NULL_TOKENS, REQUIRED_SOURCE_COLUMNS, SOURCE_TO_RAW
from tripline.sources.drift import check_schema_drift
from tripline.sources.landed import file_schemas, footer_rows, read_landed_files
from tripline.sources.zones import scan_zone_csv


def _landed_file(path, rename=None, passenger_type=pa.float64(), extra=None, rows=3):
    cols = {}
    for name in REQUIRED_SOURCE_COLUMNS:
        if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            base = dt.datetime(2024, 1, 1, 8, 0) + (dt.timedelta(minutes=10) if "drop" in name else dt.timedelta())
            cols[name] = pa.array([base] * rows, pa.timestamp("us"))
        elif name == "store_and_fwd_flag":
            cols[name] = pa.array([" N", "n", "Y "][:rows], pa.string())
        elif name in ("VendorID", "PULocationID", "DOLocationID"):
            cols[name] = pa.array([1] * rows, pa.int32())
        elif name == "payment_type":
            cols[name] = pa.array([1] * rows, pa.int64())
        elif name == "passenger_count":
            cols[name] = pa.array([1] * rows, passenger_type)
        else:
            cols[name] = pa.array([float("nan")] + [2.5] * (rows - 1), pa.float64())
    for old, new in (rename or {}).items():
        cols[new] = cols.pop(old)
    for name in extra or []:
        cols[name] = pa.array([0.0] * rows, pa.float64())
    pq.write_table(pa.table(cols), path)


def test_read_landed_files_conforms_mixed_footers(spark):
    d = tempfile.mkdtemp(prefix="landed-")
    a = os.path.join(d, "yellow_tripdata_2023-01.parquet")
    b = os.path.join(d, "yellow_tripdata_2025-01.parquet")
    _landed_file(a, rename={"Airport_fee": "airport_fee"}, passenger_type=pa.int64())
    _landed_file(b, extra=["cbd_congestion_fee"])
    df = read_landed_files(spark, file_schemas(spark, [a, b]))
    assert df.columns == list(SOURCE_TO_RAW.values()) + ["source_file", "source_row"]
    rows = df.orderBy("source_file", "source_row").collect()
    assert len(rows) == 6 and {r.source_file for r in rows} == {os.path.basename(a), os.path.basename(b)}
    assert [r.source_row for r in rows[:3]] == [0, 1, 2]
    assert rows[0].fare_amount is None and rows[1].fare_amount == 2.5
    assert [r.store_and_fwd_flag for r in rows[:3]] == [" N", "n", "Y "]
    assert dict(df.dtypes)["passenger_count"] == "double"
    fo = footer_rows(spark, file_schemas(spark, [a, b]))
    assert fo.where(F.col("column_name") == "airport_fee").count() == 1
    assert check_schema_drift(fo).count() == 0


def test_drift_findings(spark):
    def footer(name, cols):
        return [(name, 1, i, c, "double") for i, c in enumerate(cols)]

    req = REQUIRED_SOURCE_COLUMNS
    rows = (
        footer("ok.parquet", req + ["cbd_congestion_fee"])
        + footer("old.parquet", req[:-1] + ["airport_fee"])
        + footer("lower.parquet", ["vendorid"] + req[1:])
        + footer("both.parquet", req + ["airport_fee"])
        + footer("extra.parquet", req + ["trip_type_hint"])
        + footer("gone.parquet", [c for c in req if c != "RatecodeID"])
    )
    fo = spark.createDataFrame(rows, "source_file string, delivery int, position int, column_name string, physical_type string")
    got = sorted(tuple(r) for r in check_schema_drift(fo).collect())
    assert got == [
        ("both.parquet", 1, "Airport_fee", "both_airport_fee", "error"),
        ("extra.parquet", 1, "trip_type_hint", "unexpected", "warning"),
        ("gone.parquet", 1, "RatecodeID", "missing", "error"),
        ("lower.parquet", 1, "VendorID", "missing", "error"),
        ("lower.parquet", 1, "vendorid", "unexpected", "warning"),
    ]


def test_zone_null_tokens_exact_and_text_kept(spark):
    texts = CSV_NULL_TOKENS + ["", "Unknown", "nA", " Trailing ", "Café", "Café"]
    rows = [(i + 1, t, t, "Core Zone") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, service_zone string")
    out = {r.location_id: r.zone for r in scan_zone_csv(df).collect()}
    n = len(CSV_NULL_TOKENS) + 1
    assert all(out[i] is None for i in range(1, n + 1))
    assert [out[i] for i in range(n + 1, len(texts) + 1)] == ["Unknown", "nA", " Trailing ", "Café", "Café"]


def test_source_rows_unique_when_a_file_spans_several_parquet_files(spark):
    from tripline.sources.landed import with_source_row

    d = tempfile.mkdtemp(prefix="spans-")
    # Made-up rows: landed file "a" is split over two physical files, "b" sits in one of them.
    pq.write_table(pa.table({"source_file": ["a", "a", "b", "a"], "v": [1, 2, 3, 4]}), os.path.join(d, "part-0.parquet"))
    pq.write_table(pa.table({"source_file": ["a", "b", "a"], "v": [5, 6, 7]}), os.path.join(d, "part-1.parquet"))
    first = with_source_row(spark.read.parquet(d)).select("source_file", "source_row", "v")
    rows = first.collect()
    keys = [(r.source_file, r.source_row) for r in rows]
    assert len(keys) == len(set(keys)) == 7
    again = with_source_row(spark.read.parquet(d).repartition(5)).select("source_file", "source_row", "v")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_conform_with_both_airport_fee_spellings(spark):
    from tripline.sources.landed import conform_raw_rows

    d = tempfile.mkdtemp(prefix="both-")
    path = os.path.join(d, "yellow_tripdata_2024-12.parquet")
    _landed_file(path, extra=["airport_fee"])
    # Only a case-sensitive session can read such a file at all; the footer
    # audit rejects it before a default session would try.
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        scan = spark.read.parquet(path)
        assert {"Airport_fee", "airport_fee"} <= set(scan.columns)
        out = conform_raw_rows(scan.withColumn("source_file", F.lit("f"))).collect()
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert len(out) == 3 and out[1].airport_fee == 2.5


def test_footers_read_by_tasks_equal_those_read_by_spark(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripline.sources.landed import _footers, _schemas_through_spark

    paths = []
    for i in range(5):
        columns = {"VendorID": pa.array([1], pa.int32()), "vendorid": pa.array([1.5]), "at": pa.array([0], pa.timestamp("us")), f"c{i}": pa.array(["x"])}
        if i == 4:
            columns["nothing"] = pa.nulls(1)
        paths.append(f"file:{tmp_path}/f{i}.parquet")
        pq.write_table(pa.table(columns), f"{tmp_path}/f{i}.parquet")
    assert file_schemas(spark, paths) == _schemas_through_spark(spark, paths)
    # Left to Spark: a column of nulls only, and storage that a task can't open.
    frame = pd.DataFrame({"path": [paths[0], paths[4], "nowhere://x/f.parquet"]})
    assert [f is None for f in next(_footers(iter([frame])))["footer"]] == [False, True, True]
