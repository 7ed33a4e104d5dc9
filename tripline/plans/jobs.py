"""Ready-to-run jobs over a landing folder: ``job(spark, folder) -> DataFrame``.

Each job reads the folder's tables (see ``TripTables``) and returns its
result lazily; nothing is collected to the driver.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import constraints, gates
from tripline.plans import changes, loading, reports, routes, stored
from tripline.plans.tables import TripTables
from tripline.plans.warehouse import Warehouse, checkpoint_root
from tripline.schemas import SOURCE_ROW
from tripline.sources.drift import check_schema_drift as drift_audit
from tripline.sources.drift import footer_errors
from tripline.sources.landed import conform_raw_rows as conform_rows

log = logging.getLogger(__name__)


def _gate(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return gates.apply_gate(TripTables(spark, folder).raw_trips(), name)


def gate_timestamps_present(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with both timestamps present."""
    return _gate(spark, folder, "timestamps_present")


def gate_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips whose dropoff is strictly after the pickup."""
    return _gate(spark, folder, "time_order")


def gate_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips lasting one minute to four hours inclusive."""
    return _gate(spark, folder, "duration")


def gate_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips above zero and below 100 miles."""
    return _gate(spark, folder, "distance")


def gate_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with both zone ids within 1-265."""
    return _gate(spark, folder, "locations")


def gate_total_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips whose charged total is zero or more."""
    return _gate(spark, folder, "total_amount")


def gate_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with an implied speed below 90 mph."""
    return _gate(spark, folder, "speed")


def conform_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All landed trip rows in the raw layout."""
    return TripTables(spark, folder).raw_trips()


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All landed trips through the quality gates."""
    return TripTables(spark, folder).clean_trips()


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips failing at least one gate."""
    return gates.rejected_trips(TripTables(spark, folder).raw_trips())


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, clean and rejected rows per landed file."""
    return routes.file_row_counts(TripTables(spark, folder).raw_trips())


def assign_trip_id(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with their stable 64-bit ids."""
    return constraints.clean_with_ids(TripTables(spark, folder).clean_trips_with_ids())


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per declared constraint of the clean trips and zones."""
    t = TripTables(spark, folder)
    return constraints.check_constraints(t.clean_trips_with_ids(money_flag=True), t.zones())


def scan_zone_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup, typed, with CSV null tokens as NULL."""
    return TripTables(spark, folder).zones()


def check_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Footer findings of every delivered file."""
    return drift_audit(TripTables(spark, folder).file_columns())


def trips_with_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips named by the zones of both ends."""
    t = TripTables(spark, folder)
    return routes.trips_with_zones(t.clean_trips(), t.zones())


def route_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per directed route."""
    return routes.route_volume(TripTables(spark, folder).clean_trips())


def route_median_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Count and median duration of each busy route."""
    return routes.route_median_duration(TripTables(spark, folder).clean_trips())


def route_late_share(spark: SparkSession, folder: str) -> DataFrame:
    """Late trips and their share per busy route."""
    return routes.route_late_share(TripTables(spark, folder).clean_trips())


def flag_late_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip on a busy route flagged late or not."""
    return routes.flag_late_trips(TripTables(spark, folder).clean_trips())


def route_hour_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Late share per route and pickup hour."""
    return routes.route_hour_reliability(TripTables(spark, folder).clean_trips())


def route_late_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Late share per busy route and pickup month against the route's median."""
    return routes.route_late_share_trend(TripTables(spark, folder).clean_trips())


def unreliable_routes_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Late share per busy route against a sketch median."""
    return routes.unreliable_routes_approx(TripTables(spark, folder).clean_trips())


def slowest_zones_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Slowest zones per hour with sketch medians."""
    t = TripTables(spark, folder)
    return routes.slowest_zones_approx(t.clean_trips(), t.zones())


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: footer errors and warnings, rows it would land and keep."""
    from tripline.plans.audit import landing_audit as audit
    from tripline.schemas import RAW_COLUMNS

    t = TripTables(spark, folder)
    rows = t.raw_trips().withColumn("delivery", F.lit(1)).unionByName(
        conform_rows(t.table("trip_corrections")).withColumn("delivery", F.lit(2))
    )
    return audit(t.landed_files(), t.file_columns(), rows.select(*RAW_COLUMNS, "delivery"))


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each quality gate rejects, per landed file."""
    return changes.rejection_reasons(TripTables(spark, folder).raw_trips())


def deduplicated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean trip once, however many files repeat it."""
    return changes.deduplicated_trips(TripTables(spark, folder).clean_trips())


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that second deliveries remove, add or repeat differently."""
    t = TripTables(spark, folder)
    return changes.redelivery_changes(t.landed_files(), t.raw_trips(), conform_rows(t.table("trip_corrections")))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean duration and speed per pickup hour."""
    return reports.hourly_profile(TripTables(spark, folder).clean_trips())


def slowest_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Five slowest pickup zones per hour."""
    t = TripTables(spark, folder)
    return reports.slowest_zones(t.clean_trips(), t.zones())


def zone_hour_median_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Median speed of every busy zone-hour, ranked within the hour."""
    t = TripTables(spark, folder)
    return reports.zone_hour_median_speed(t.clean_trips(), t.zones())


def unreliable_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 routes that most often overrun their median duration."""
    t = TripTables(spark, folder)
    return reports.unreliable_routes(t.clean_trips(), t.zones())


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean duration per month with a moving average and change."""
    return reports.monthly_trend(TripTables(spark, folder).clean_trips())


# -- load jobs: each runs in a new warehouse under spark.checkpoint.dir -----

_RAW_OUT = [c for c in Warehouse.RAW_COLUMNS if c != SOURCE_ROW]


def _first_load(spark: SparkSession, folder: str) -> tuple[Warehouse, TripTables, loading.RunOutcome]:
    """Load and clean every first delivery, each file on its own."""
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    files = loading.ordered_files(t.landed_files())
    footers = t.file_columns().where(F.col("delivery") == 1)
    out = loading.process_files(wh, files, footers, t.raw_trips_positioned(), stop_at_first_failure=False)
    return wh, t, out


def load_zones_once(spark: SparkSession, folder: str) -> DataFrame:
    """The zones table after loading the lookup into an empty warehouse.

    A lookup with a null or repeated id is refused and nothing is written,
    so the table is then empty.
    """
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    try:
        loading.load_zones_once(wh, t.zones())
    except loading.LoadError as e:
        log.error("zone load refused: %s", e)
    return wh.zones()


def ingest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows after loading every first delivery; files with footer errors load nothing."""
    wh, _, _ = _first_load(spark, folder)
    return wh.raw().select(*_RAW_OUT)


def clean_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows after loading and cleaning every first delivery."""
    wh, _, _ = _first_load(spark, folder)
    return wh.clean().select(*Warehouse.CLEAN_COLUMNS)


def backfill_months(spark: SparkSession, folder: str) -> DataFrame:
    """Registry after a backfill of all first deliveries in month order."""
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    loading.backfill_months(wh, t.landed_files(), t.file_columns(), t.raw_trips_positioned(), t.zones())
    return wh.registry().select("source_file", "status", "row_count")


def force_reload_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per redelivered file: its state after a forced reload of its second delivery."""
    wh, t, _ = _first_load(spark, folder)
    landed = t.landed_files()
    again = [r["source_file"] for r in landed.where(F.col("delivery") == 2).orderBy("trip_month", "source_file").collect()]
    footers = t.file_columns().where(F.col("delivery") == 2)
    loading.process_files(
        wh, again, footers, t.raw_trips_positioned("trip_corrections"), force=True, stop_at_first_failure=False
    )
    state = loading.file_state(wh).where(F.col("source_file").isin(again))
    return state.select("source_file", "raw_rows", "clean_rows", "status", "row_count")


def replace_file_at_once(spark: SparkSession, folder: str) -> DataFrame:
    """What readers find of each redelivered file before, during a crash of and after its replacement.

    The load of the second deliveries is stopped twice, when all new raw and when all new clean
    rows are written but not current, and then run to its end. One row for each file, ``layer``
    and ``moment`` (``before``, ``crashed``, ``after``) with the rows stored for readers.
    """
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    keys = ["source_file", "delivery"]
    sound = t.file_columns().select(keys).distinct().join(footer_errors(t.file_columns()), keys, "left_anti")
    both = t.landed_files().join(sound, keys, "left_semi").groupBy("source_file").agg(F.count_distinct("delivery").alias("n"))
    files = [r["source_file"] for r in both.where("n = 2").orderBy("source_file").collect()]
    seen = []

    def look(layer: str, moment: str) -> None:
        # Each frame goes on reading the rows that are current now.
        rows = (wh.raw() if layer == "raw" else wh.clean()).groupBy("source_file").agg(F.count(F.lit(1)).alias("stored_rows"))
        asked = spark.createDataFrame([(f, layer, moment) for f in files], "source_file string, layer string, moment string")
        seen.append(asked.join(rows, "source_file", "left").fillna(0, ["stored_rows"]))

    def load(delivery: int, crash_at: str | None = None) -> None:
        def crash(stage: str) -> None:
            if stage == crash_at:
                raise loading.SimulatedCrash(stage)

        rows = t.raw_trips_positioned("taxi_trips" if delivery == 1 else "trip_corrections")
        footers = t.file_columns().where(F.col("delivery") == delivery)
        try:
            loading.process_files(wh, files, footers, rows, force=True, stop_at_first_failure=False, interrupt=crash)
        except loading.SimulatedCrash:
            pass

    load(1)
    look("raw", "before")
    look("clean", "before")
    load(2, crash_at="raw_written")
    look("raw", "crashed")
    load(2, crash_at="registry_completed")
    look("clean", "crashed")
    load(2)
    look("raw", "after")
    look("clean", "after")
    return reduce(DataFrame.unionByName, seen)


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """State after a backfill that crashed mid-write is simply run again."""
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    rows = t.raw_trips_positioned()

    def crash_after_raw(stage: str) -> None:
        if stage == "raw_written":
            raise loading.SimulatedCrash(stage)

    try:
        loading.backfill_months(wh, t.landed_files(), t.file_columns(), rows, t.zones(), interrupt=crash_after_raw)
    except loading.SimulatedCrash:
        pass
    loading.backfill_months(wh, t.landed_files(), t.file_columns(), rows, t.zones())
    return loading.file_state(wh).select("source_file", "status", "raw_rows", "clean_rows")


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Registry state and stored rows of every first delivery after a backfill."""
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    loading.backfill_months(wh, t.landed_files(), t.file_columns(), t.raw_trips_positioned(), t.zones())
    return changes.load_audit(wh, t.landed_files())


def warehouse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All four reports from stored clean trips, after every delivery and redelivery was loaded."""
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    rows = {1: t.raw_trips_positioned(), 2: t.raw_trips_positioned("trip_corrections")}
    stored.load_newest_deliveries(wh, t.landed_files(), t.file_columns(), rows)
    return stored.all_reports(wh.clean(), t.zones())


def registry_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Files a plain rerun must load after a backfill that stopped at a failure."""
    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    loading.backfill_months(wh, t.landed_files(), t.file_columns(), t.raw_trips_positioned(), t.zones())
    candidates = t.landed_files().where(F.col("delivery") == 1)
    return loading.registry_pending(candidates, wh.registry(), force=False)


# -- streaming jobs -----------------------------------------------------------


def clean_trips_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows written by the cleaning stream run over every landed trip."""
    from tripline.streaming.clean_stream import start_clean_trips_stream

    t = TripTables(spark, folder)
    base = f"{checkpoint_root(spark)}/clean-stream-{uuid.uuid4().hex[:12]}"
    schema = t.table("taxi_trips").schema
    q = start_clean_trips_stream(
        spark, t.stream_path("taxi_trips"), schema, f"{base}/output", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/output")


def ingest_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: the state after streaming every delivery into a new warehouse."""
    from tripline.streaming.delivery_stream import delivery_state, start_delivery_stream

    t = TripTables(spark, folder)
    wh = Warehouse.fresh(spark)
    q = start_delivery_stream(
        wh,
        t.stream_path("landed_files"),
        t.file_columns,
        t.delivery_rows,
        f"{wh.root}/_delivery_stream_checkpoint",
    )
    q.awaitTermination()
    return delivery_state(wh)
