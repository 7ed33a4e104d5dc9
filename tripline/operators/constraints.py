"""Trip ids and the declared constraints of the clean tables.

Plain Parquet tables cannot enforce NOT NULL, primary keys or CHECK
constraints, so the pipeline counts violations itself before each write and
refuses to write when any count is above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.trip import trip_id
from tripline.schemas import CLEAN_COLUMNS, SOURCE_ROW, TRIP_ID

MONEY_FLAG = "_money_not_finite"

TRIP_RULES = [
    "trip_id_null",
    "trip_id_repeated",
    "pickup_ts_null",
    "dropoff_ts_null",
    "duration_not_positive",
    "distance_null",
    "pu_location_null",
    "do_location_null",
    "source_file_null",
    "money_not_finite",
]
ZONE_RULES = ["location_id_null", "location_id_repeated"]


def money_not_finite_flag() -> Column:
    """True when a raw fare, tip or total is infinite or NaN."""
    flags = [
        F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))
        for c in ("fare_amount", "tip_amount", "total_amount")
    ]
    return F.coalesce(flags[0] | flags[1] | flags[2], F.lit(False))


def assign_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id`` from ``source_file`` and ``source_row``; drop ``source_row``.

    The id depends only on the file and the row's position in it, so it is
    the same on every rerun, for any partitioning and file order, and
    rebuilding one file leaves other files' ids alone.
    """
    others = [c for c in trips.columns if c not in (TRIP_ID, SOURCE_ROW)]
    return trips.select(trip_id(F.col("source_file"), F.col(SOURCE_ROW)).alias(TRIP_ID), *others)


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False))).cast("long")


def trip_row_violations() -> dict[str, Column]:
    """Per-row rules as aggregate columns over clean trips."""
    return {
        "trip_id_null": _count_if(F.col(TRIP_ID).isNull()),
        "pickup_ts_null": _count_if(F.col("pickup_ts").isNull()),
        "dropoff_ts_null": _count_if(F.col("dropoff_ts").isNull()),
        "duration_not_positive": _count_if(F.col("duration_min").isNull() | (F.col("duration_min") <= 0)),
        "distance_null": _count_if(F.col("trip_distance_mi").isNull()),
        "pu_location_null": _count_if(F.col("pu_location_id").isNull()),
        "do_location_null": _count_if(F.col("do_location_id").isNull()),
        "source_file_null": _count_if(F.col("source_file").isNull()),
        "money_not_finite": _count_if(F.col(MONEY_FLAG)),
    }


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """One-row frame: number of rows whose non-null ``key`` occurs more than once."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("v"))


def trip_violations(trips: DataFrame) -> DataFrame:
    """``rule, violations`` for every trip rule over clean trips, zero counts included.

    Without a ``_money_not_finite`` column, that rule is left to the check of the raw rows.
    """
    rules = {r: c for r, c in trip_row_violations().items() if r != "money_not_finite" or MONEY_FLAG in trips.columns}
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    counted = trips.agg(*[c.alias(r) for r, c in rules.items()])
    return counted.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)").unionByName(
        repeated_rows(trips, TRIP_ID).select(F.lit("trip_id_repeated").alias("rule"), F.col("v").alias("violations"))
    )


def broken_rules_by_file(trips: DataFrame) -> DataFrame:
    """``source_file, rule, violations`` of stored clean trips; rules that a file keeps give no row.

    Repeated ids are looked for with bitmaps, 32,768 ids to each: only where a bitmap has fewer ids than
    rows are the ids themselves grouped. A repeated id counts in every file that has it.
    """
    rules = {r: c for r, c in trip_row_violations().items() if r != "money_not_finite"}
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    by_file = trips.groupBy("source_file").agg(*[c.alias(r) for r, c in rules.items()])
    found = by_file.selectExpr("source_file", f"stack({len(rules)}, {pairs}) as (rule, violations)").where("violations > 0")
    ids = trips.where(F.col(TRIP_ID).isNotNull()).select(TRIP_ID, "source_file", F.bitmap_bucket_number(TRIP_ID).alias("_bucket"))
    different = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(TRIP_ID)))
    crowded = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), different.alias("_ids")).where("_n > _ids")
    # Few bitmaps are crowded, if any. They go to all tasks, so that the ids stay where they are.
    suspects = ids.join(F.broadcast(crowded.select("_bucket")), "_bucket", "left_semi")
    twice = suspects.groupBy(TRIP_ID).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = suspects.join(twice, TRIP_ID, "left_semi").groupBy("source_file").agg(F.count(F.lit(1)).alias("violations"))
    return found.unionByName(repeated.select("source_file", F.lit("trip_id_repeated").alias("rule"), "violations"))


def check_constraints(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``rule, violations`` for every trip and zone rule, zero counts included.

    ``trips`` are clean trips with ``trip_id`` and the ``_money_not_finite``
    flag from their raw row; ``zones`` are typed zone rows.
    """
    parts = [
        trip_violations(trips),
        zones.agg(_count_if(F.col("location_id").isNull()).alias("v")).select(
            F.lit("location_id_null").alias("rule"), F.col("v").alias("violations")
        ),
        repeated_rows(zones, "location_id").select(
            F.lit("location_id_repeated").alias("rule"), F.col("v").alias("violations")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_with_ids(clean: DataFrame) -> DataFrame:
    """Order clean columns as stored: ``trip_id`` first."""
    return clean.select(TRIP_ID, *CLEAN_COLUMNS)
