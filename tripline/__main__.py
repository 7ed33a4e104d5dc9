"""Command line: ``python -m tripline <command> ...``.

Under ``spark-submit``, ship the package with ``--py-files`` and pass this
file as the application.

Commands:

* ``backfill LANDING WAREHOUSE [--force]``: load zones once, then load and
  clean every first delivery in month order; exits 1 at the first failure.
* ``load FOLDER WAREHOUSE --months 2024-01 2024-02 [--zones CSV] [--force]``: load
  and clean the monthly files of these months, in this order, and print what
  happened to each; exits 1 at the first file that fails.
* ``stored-reports WAREHOUSE [NAME]``: print the four reports, or one of them,
  from what the warehouse's loads stored.
* ``report NAME LANDING``: print one report over a landing folder
  (``hourly_profile``, ``slowest_zones``, ``unreliable_routes``,
  ``monthly_trend``, ``landing_audit``, ...).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from tripline.plans import jobs, loading
from tripline.plans.monthly import file_outcomes, load_months
from tripline.plans.stored import stored_reports
from tripline.plans.tables import TripTables
from tripline.plans.warehouse import Warehouse
from tripline.sources.zones import read_zone_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripline", description="Trip-reliability loading and reports on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("backfill", help="load and clean every landed first delivery")
    b.add_argument("landing")
    b.add_argument("warehouse")
    b.add_argument("--namespace", default="trips")
    b.add_argument("--force", action="store_true")
    r = sub.add_parser("report", help="print a report over a landing folder")
    r.add_argument("name")
    r.add_argument("landing")
    r.add_argument("--rows", type=int, default=50)
    m = sub.add_parser("load", help="load and clean the monthly files of chosen months")
    m.add_argument("folder")
    m.add_argument("warehouse")
    m.add_argument("--months", nargs="+", required=True, metavar="YYYY-MM")
    m.add_argument("--zones", help="CSV file of the zone lookup, loaded once")
    m.add_argument("--namespace", default="trips")
    m.add_argument("--force", action="store_true")
    q = sub.add_parser("stored-reports", help="print reports over the stored trips")
    q.add_argument("warehouse")
    q.add_argument("name", nargs="?")
    q.add_argument("--namespace", default="trips")
    q.add_argument("--rows", type=int, default=200)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tripline-{args.command}").getOrCreate()
    if args.command == "backfill":
        t = TripTables(spark, args.landing)
        wh = Warehouse(spark, args.warehouse, namespace=args.namespace)
        out = loading.backfill_months(
            wh, t.landed_files(), t.file_columns(), t.raw_trips_positioned(), t.zones(), force=args.force
        )
        for row in wh.registry().orderBy("source_file").toLocalIterator():
            print(*row, sep="\t")
        return 0 if out.ok else 1
    if args.command == "load":
        wh = Warehouse(spark, args.warehouse, namespace=args.namespace)
        if args.zones:
            loading.load_zones_once(wh, read_zone_csv(spark, args.zones))
        out = load_months(wh, args.folder, args.months, force=args.force)
        file_outcomes(spark, out).show(len(out.tried), truncate=False)
        wh.publish()
        return 0 if out.ok else 1
    if args.command == "stored-reports":
        found = stored_reports(Warehouse(spark, args.warehouse, namespace=args.namespace))
        (found.where(found.report == args.name) if args.name else found).show(args.rows, truncate=False)
        return 0
    job = getattr(jobs, args.name, None)
    if job is None:
        parser.error(f"unknown report {args.name!r}")
    job(spark, args.landing).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
