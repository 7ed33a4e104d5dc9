"""Loading monthly trip files as they lie in a folder, month by month."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tripline.plans.loading import RunOutcome, process_files
from tripline.plans.warehouse import Warehouse
from tripline.sources.drift import footer_errors
from tripline.sources.landed import file_schemas, footer_rows, read_landed_files


def month_files(spark: SparkSession, folder: str, month: str) -> list[str]:
    """Paths of the trip files of one month (``YYYY-MM``) in name order. Lists the folder, reads no file."""
    return folder_files(spark, folder, [month])[month]


def folder_files(spark: SparkSession, folder: str, months: list[str]) -> dict[str, list[str]]:
    """Paths of the trip files of each month (``YYYY-MM``) in name order. Lists the folder once, reads no file."""
    for month in months:
        if not re.fullmatch(r"\d{4}-\d{2}", month):
            raise ValueError(f"{month!r} is no month of the form YYYY-MM")
    pattern = f"yellow_tripdata_{{{','.join(months)}}}{{.parquet,_*.parquet}}"
    listed = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    found: dict[str, list[str]] = {month: [] for month in months}
    for r in listed.orderBy("path").collect():
        found[r["path"].rsplit("/", 1)[-1][16:23]].append(r["path"])
    return found


def load_months(wh: Warehouse, folder: str, months: list[str], force: bool = False, apart: bool = False) -> RunOutcome:
    """Load and clean the trip files of the named months, in the order named and by name within a month.

    All months are one run, however many there are. It stops at the first file that fails; with
    ``apart``, a failing file only stops its own month. Footers are checked before any row is
    read; what failed is in the outcome's ``failed`` and in the log. Files that an earlier run
    completed are not loaded again unless ``force`` is set, but cleaned again.
    """
    spark, months = wh.spark, list(dict.fromkeys(months))
    if not months:
        return RunOutcome()
    found = folder_files(spark, folder, months)
    schemas = file_schemas(spark, [path for month in months for path in found[month]])
    names = {path.rsplit("/", 1)[-1]: path for path in schemas}
    footers = footer_rows(spark, schemas)
    drifted = {r["source_file"] for r in footer_errors(footers).collect()}
    rows = read_landed_files(spark, {p: schemas[p] for name, p in names.items() if name not in drifted})
    stops = {name: name[16:23] for name in names} if apart else None
    return process_files(wh, list(names), footers, rows, force=force, stops=stops)


def load_month(wh: Warehouse, folder: str, month: str, force: bool = False) -> RunOutcome:
    """``load_months`` for a single month."""
    return load_months(wh, folder, [month], force)


def file_outcomes(spark: SparkSession, run: RunOutcome) -> DataFrame:
    """One row for each file that a run tried: ``position`` from 1, ``source_file``, ``outcome`` and ``raw_rows``.

    The outcome is ``failed``, ``skipped`` if the file's raw rows were stored before, or ``loaded``.
    ``raw_rows`` counts the raw rows that this run stored, null if the file failed.
    """
    rows = []
    for position, f in enumerate(run.tried, 1):
        outcome = "failed" if f in run.failed else "skipped" if f in run.skipped else "loaded"
        rows.append((position, f, outcome, None if outcome == "failed" else run.raw_counts.get(f, 0)))
    return spark.createDataFrame(rows, "position int, source_file string, outcome string, raw_rows long")
