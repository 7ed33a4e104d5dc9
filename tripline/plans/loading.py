"""Idempotent loading: landed files -> raw partitions -> clean partitions.

A run takes landed files in a fixed order and, for each, decides from the
registry whether its raw rows must be (re)loaded: only a ``completed``
status without ``force`` skips the raw load. The clean rebuild runs for
every file of the run, loaded or skipped.

A run is a handful of Spark jobs however many files it covers. All raw rows are written
first, into a folder that nobody reads yet; one aggregate over what was written tells per
file how many rows it has, how many pass the gates and whether any cannot be stored clean;
then the clean rows are written and checked in the same way. Only then do two entries of
the registry log make the new raw and the new clean rows current, each in one step. Files
after the first failing one are left as a file-by-file loop would leave them.

Failure rules per file:

* a footer error writes nothing; an existing registry row becomes
  ``failed`` (other fields kept); a first load leaves no registry row;
* a clean-blocking value (out-of-range SMALLINT, money too large or not
  finite) or a broken constraint keeps the new raw rows (raw commits on its own) and
  the old clean rows, and marks the file ``failed``.

After a crash at any point, readers see old or new rows, never a mix, and rerunning repeats
no row: files left ``in_progress`` or ``failed`` are simply loaded again.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.operators.constraints import assign_trip_id, broken_rules_by_file, money_not_finite_flag, trip_violations
from tripline.operators.gates import all_gates, clean_trips
from tripline.plans.parts import write_parts
from tripline.plans.warehouse import RETRACTED, Warehouse, now
from tripline.schemas import SOURCE_ROW
from tripline.sources.drift import check_schema_drift

log = logging.getLogger(__name__)

# Largest money value a DECIMAL(10,2) column holds.
_MONEY_LIMIT = 10**8


class LoadError(RuntimeError):
    """A file could not be loaded or cleaned."""


class SimulatedCrash(RuntimeError):
    """Raised by an ``interrupt`` hook to stop a run as a crash would."""


@dataclass
class FileDecision:
    source_file: str
    load_raw: bool
    rows: int = 0
    clean_rows: int = 0
    failure: str | None = None


@dataclass
class RunOutcome:
    """What a run did: files loaded, skipped, cleaned and the failure if any."""

    tried: list[str] = field(default_factory=list)
    loaded: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    cleaned: dict[str, int] = field(default_factory=dict)
    raw_counts: dict[str, int] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)
    not_attempted: list[str] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return not self.failed


def _out_of_smallint(c: Column) -> Column:
    return c.isNotNull() & ((c < -32768) | (c > 32767))


def clean_blocking_flag() -> Column:
    """True for a raw row that passes the gates but cannot be stored clean."""
    # Rounds to 10^8 or more, so it cannot be stored as DECIMAL(10,2).
    money_too_large = [
        F.coalesce(F.abs(F.col(c)) >= F.lit(_MONEY_LIMIT - 0.005), F.lit(False))
        for c in ("fare_amount", "tip_amount", "total_amount")
    ]
    passengers = F.rint(F.nullif(F.col("passenger_count"), F.lit(0.0)))
    bad = (
        _out_of_smallint(F.col("vendor_id"))
        | _out_of_smallint(passengers)
        | _out_of_smallint(F.col("pu_location_id"))
        | _out_of_smallint(F.col("do_location_id"))
        | _out_of_smallint(F.col("payment_type"))
        | money_not_finite_flag()
        | money_too_large[0]
        | money_too_large[1]
        | money_too_large[2]
    )
    return all_gates() & F.coalesce(bad, F.lit(False))


def file_checks(rows: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Per file: (rows, rows passing the gates, clean-blocking rows).

    One aggregate; its output has one row per file.
    """
    stats = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(all_gates()).alias("clean"),
        F.count_if(clean_blocking_flag()).alias("blocked"),
    )
    return {r["source_file"]: (r["n"], r["clean"], r["blocked"]) for r in stats.collect()}


def registry_pending(candidates: DataFrame, registry: DataFrame, force: bool = False) -> DataFrame:
    """Candidate files a run must load: all when forced, else all not ``completed``."""
    files = candidates.select("source_file").distinct()
    if force:
        return files
    done = registry.where(F.col("status") == "completed").select("source_file")
    return files.join(done, "source_file", "left_anti")


def load_zones_once(wh: Warehouse, zones: DataFrame) -> DataFrame:
    """Write the zone lookup only when the zones table is empty; never refresh it.

    A NULL or repeated ``location_id`` fails the load before anything is
    written. Returns the zones table after the job.
    """
    if not wh.zones().isEmpty():
        log.info("zones already loaded; skipping")
        return wh.zones()
    keys = zones.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    bad = keys.where(F.col("location_id").isNull() | (F.col("n") > 1)).limit(1).collect()
    if bad:
        raise LoadError(f"zone lookup has a null or repeated location_id: {bad[0]['location_id']}")
    zones.select("location_id", "borough", "zone", "service_zone").write.insertInto(wh.zones_table)
    return wh.zones()


def _refuse_violations(clean: DataFrame) -> None:
    """Raise ``LoadError`` if clean rows break a rule of the clean table, before anything is written."""
    broken = {r["rule"]: r["violations"] for r in trip_violations(clean).where("violations > 0").collect()}
    if broken:
        raise LoadError(f"clean rows break constraints: {broken}")


def _rows_of(rows: DataFrame, files: list[str]) -> DataFrame:
    return rows.where(F.col("source_file").isin(files))


def process_files(
    wh: Warehouse,
    files: list[str],
    footers: DataFrame,
    rows: DataFrame,
    *,
    force: bool = False,
    stop_at_first_failure: bool = True,
    clean: bool = True,
    stops: dict[str, str] | None = None,
    interrupt: Callable[[str], None] | None = None,
) -> RunOutcome:
    """Load and, unless ``clean`` is false, clean ``files`` in the given order.

    A failing file stops the run, unless ``stop_at_first_failure`` is false. If ``stops`` puts
    files into named groups, it stops only the later files of its group.
    A file without any footer row has drifted: nothing of it can be trusted.
    ``footers`` are the files' ``file_columns`` rows; ``rows`` their raw rows
    with ``source_file`` and ``source_row``. ``interrupt(stage)`` is called
    between steps and may raise ``SimulatedCrash`` to test restarts.
    """
    t0 = time.perf_counter()

    def step(stage: str) -> None:
        log.info("%s after %.2f s", stage, time.perf_counter() - t0)
        (interrupt or (lambda s: None))(stage)

    outcome = RunOutcome()
    before = {r["source_file"]: r for r in wh.states().where(F.col("source_file").isin(files)).collect()}
    listed = {f: r for f, r in before.items() if r["status"] not in (None, RETRACTED)}
    decisions = [FileDecision(f, force or f not in listed or listed[f]["status"] != "completed") for f in files]
    pending = [d.source_file for d in decisions if d.load_raw]
    drifted = _drifted(footers, pending)

    def tried(failed: Callable[[FileDecision], object]) -> list[FileDecision]:
        """The files that a run reaches if some fail."""
        stopped, out = set(), []
        for d in decisions:
            group = (stops or {}).get(d.source_file)
            if group not in stopped:
                out.append(d)
                if failed(d) and stop_at_first_failure:
                    stopped.add(group)
        return out

    # No rows are read of files behind one whose footer stops the run.
    reached = {d.source_file for d in tried(lambda d: d.source_file in drifted)}
    fresh = [f for f in pending if f in reached and f not in drifted]
    started, committed = now(), {}
    attempted: list[FileDecision] = []
    try:
        places = {d.source_file: before[d.source_file]["raw_load"] for d in decisions if d.source_file in reached and not d.load_raw}
        written = 0
        if fresh:
            rows_before = lambda f: listed[f]["row_count"] if f in listed else None
            wh.append_registry(wh.state_rows([(f, "in_progress", rows_before(f), started) for f in fresh]))
            step("in_progress")
            raw_load, written = wh.write(wh.RAW, _rows_of(rows, fresh))
            places |= dict.fromkeys(fresh, raw_load)
            step("raw_written")
        raw_at = lambda names: wh.rows_at(wh.RAW, [(places[f], f) for f in names if places[f]])
        checks = file_checks(raw_at(places))
        if sum(checks.get(f, (0,))[0] for f in fresh) != written:
            raise LoadError(f"{written} raw rows were written, but others are stored")
        for d in decisions:
            d.rows, d.clean_rows, blocked = checks.get(d.source_file, (0, 0, 0))
            if d.load_raw and d.source_file in drifted:
                d.failure = "schema drift: " + ", ".join(sorted(drifted[d.source_file]))
            elif blocked and clean:
                d.failure = f"{blocked} rows cannot be stored clean (out of range or not finite)"
        attempted = tried(lambda d: d.failure)
        to_clean = [d.source_file for d in attempted if not d.failure and clean]
        if to_clean:
            trips = assign_trip_id(clean_trips(raw_at(to_clean), keep=(SOURCE_ROW,)))
            clean_load = write_clean(wh, trips)
            broken: dict[str, dict[str, int]] = {}
            for r in broken_rules_by_file(wh.rows_at(wh.CLEAN, [(clean_load, f) for f in to_clean])).collect():
                broken.setdefault(r["source_file"], {})[r["rule"]] = r["violations"]
            for d in attempted:
                if d.source_file in broken:
                    d.failure = f"clean rows break constraints: {broken[d.source_file]}"
            attempted = tried(lambda d: d.failure)
            to_clean = [d.source_file for d in attempted if d.source_file in to_clean and not d.failure]
            write_parts(wh, clean_load, to_clean)
        # Nothing that readers see has changed so far. Each of the next two entries makes its rows current in one step.
        loaded = [d for d in attempted if d.source_file in fresh]
        if fresh:
            finished = now()
            committed = {
                d.source_file: {"row_count": d.rows, "started_at": started, "completed_at": finished} for d in loaded
            }
            done = [(f, "completed", *state.values(), raw_load) for f, state in committed.items()]
            wh.append_registry(wh.state_rows(done + [_as_before(f, listed, started) for f in fresh if f not in committed]))
            outcome.loaded = list(committed)
            outcome.raw_counts = {d.source_file: d.rows for d in loaded}
            step("registry_completed")
        if to_clean:
            wh.append_registry(wh.state_rows([(f, None, None, None, None, None, clean_load) for f in to_clean]))
            outcome.cleaned = {d.source_file: d.clean_rows for d in attempted if d.source_file in to_clean}
            for f, n in outcome.cleaned.items():
                log.info("clean rows for %s: %d", f, n)
            step("clean_written")
    except SimulatedCrash:
        raise
    except Exception:
        # The run stopped part way: none of its files may look completed. A rerun loads them again.
        # Files whose raw rows were committed keep a (failed) registry row.
        touched = [d.source_file for d in attempted] if committed else fresh
        _mark_failed(wh, {**listed, **committed}, touched, started)
        raise
    outcome.tried = [d.source_file for d in attempted]
    outcome.skipped = [d.source_file for d in attempted if not d.load_raw]
    outcome.not_attempted = [d.source_file for d in decisions if d not in attempted]
    outcome.failed = {d.source_file: d.failure for d in attempted if d.failure}
    if outcome.failed:
        _mark_failed(wh, {**listed, **committed}, list(outcome.failed), started)
        for f, failure in outcome.failed.items():
            log.error("FAILED %s: %s", f, failure)
    return outcome


def write_clean(wh: Warehouse, trips: DataFrame) -> str:
    """Write clean rows into a new load, sorted by pickup time, so that reading a time range skips row groups."""
    return wh.write(wh.CLEAN, trips, sort=("pickup_ts",))[0]


def _drifted(footers: DataFrame, files: list[str]) -> dict[str, list[str]]:
    """What is wrong with the footers of ``files``, by file; unknown columns are only logged."""
    # Footer findings are a few rows per file.
    findings = check_schema_drift(footers.where(F.col("source_file").isin(files))).collect()
    described = {r["source_file"] for r in footers.select("source_file").distinct().collect()}
    drifted = {f: ["no footer"] for f in files if f not in described}
    for r in findings:
        if r["severity"] == "warning":
            log.warning("%s: unexpected column %r is ignored", r["source_file"], r["column_name"])
        else:
            drifted.setdefault(r["source_file"], []).append(f"{r['finding']} {r['column_name']}")
    return drifted


def _as_before(f: str, listed: dict, started) -> tuple:
    """The log row that gives a file its earlier registry row back, or none if it had none."""
    if f not in listed:
        return f, RETRACTED, None, started
    return f, *(listed[f][c] for c in ("status", "row_count", "started_at", "completed_at"))


def _mark_failed(wh: Warehouse, listed: dict, files: list[str], started) -> None:
    """``failed`` for files that had a registry row, no row for first loads."""
    rows = []
    for f in dict.fromkeys(files):
        if f in listed:
            rows.append((f, "failed", *(listed[f][c] for c in ("row_count", "started_at", "completed_at"))))
        else:
            rows.append((f, RETRACTED, None, started))
    if rows:
        wh.append_registry(wh.state_rows(rows))


def ordered_files(landed_files: DataFrame, delivery: int = 1) -> list[str]:
    """Names of landed files of one delivery in (trip_month, source_file) order."""
    d = landed_files.where(F.col("delivery") == delivery).select("trip_month", "source_file").distinct()
    return [r["source_file"] for r in d.orderBy("trip_month", "source_file").collect()]


def backfill_months(
    wh: Warehouse,
    landed_files: DataFrame,
    footers: DataFrame,
    rows: DataFrame,
    zones: DataFrame,
    *,
    force: bool = False,
    interrupt: Callable[[str], None] | None = None,
) -> RunOutcome:
    """Load zones once, then load and clean every first delivery in month order.

    Stops at the first failing file; later files are not tried.
    """
    try:
        load_zones_once(wh, zones)
    except LoadError as e:
        out = RunOutcome(failed={"<zones>": str(e)})
        out.not_attempted = ordered_files(landed_files)
        return out
    hook = interrupt or (lambda stage: None)
    hook("zones_loaded")
    files = ordered_files(landed_files)
    fdel = footers.where(F.col("delivery") == 1)
    return process_files(wh, files, fdel, rows, force=force, stop_at_first_failure=True, interrupt=interrupt)


def ingest_month(
    wh: Warehouse, source_file: str, footers: DataFrame, rows: DataFrame, force: bool = False
) -> DataFrame:
    """Load one landed file's raw partition, all or nothing. Clean rows stay as they are.

    Raises ``LoadError`` when the file fails; returns its raw rows after the job.
    """
    out = process_files(wh, [source_file], footers, rows, force=force, clean=False)
    if out.failed:
        raise LoadError(out.failed[source_file])
    return wh.raw().where(F.col("source_file") == source_file)


def clean_month(wh: Warehouse, source_file: str) -> DataFrame:
    """Rebuild one file's clean partition from its stored raw rows.

    Checks first; on a blocking value raises and keeps the old clean rows.
    Returns the file's clean rows after the job.
    """
    raw = wh.raw().where(F.col("source_file") == source_file)
    _, clean, blocked = file_checks(raw).get(source_file, (0, 0, 0))
    if blocked:
        raise LoadError(f"{source_file}: {blocked} rows cannot be stored clean")
    load = write_clean(wh, assign_trip_id(clean_trips(raw, keep=(SOURCE_ROW,))))
    rows = wh.rows_at(wh.CLEAN, [(load, source_file)])
    _refuse_violations(rows)
    write_parts(wh, load, [source_file])
    wh.append_registry(wh.state_rows([(source_file, None, None, None, None, None, load)]))
    log.info("clean rows for %s: %d", source_file, clean)
    return rows


def file_state(wh: Warehouse) -> DataFrame:
    """Per registry row: ``source_file, status, row_count, raw_rows, clean_rows``."""
    raw = wh.raw().groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = wh.clean().groupBy("source_file").agg(F.count(F.lit(1)).alias("clean_rows"))
    reg = wh.registry().select("source_file", "status", "row_count")
    out = reg.join(raw, "source_file", "left").join(clean, "source_file", "left")
    return out.select(
        "source_file",
        "status",
        "row_count",
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
    )
