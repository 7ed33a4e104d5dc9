"""Pre-load audit of landed deliveries.

Before a backfill, shows per delivery whether its footer would stop the
load and how many rows it would land and keep, so problems are seen before
anything is written. Read-only: one aggregate over each delivery's rows and
one over the footers, joined on the (file, delivery) key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.gates import all_gates
from tripline.sources.drift import check_schema_drift


def landing_audit(landed_files: DataFrame, footers: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per delivery: footer findings and raw, clean and rejected rows.

    ``rows`` are raw-layout rows of every delivery with a ``delivery``
    column. ``loadable`` is false when the footer has an error.
    """
    keys = ["source_file", "delivery"]
    findings = check_schema_drift(footers).groupBy(*keys).agg(
        F.count_if(F.col("severity") == "error").alias("footer_errors"),
        F.count_if(F.col("severity") == "warning").alias("footer_warnings"),
    )
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(all_gates()).alias("clean_rows"),
    )
    deliveries = landed_files.select(*keys, "trip_month", "landed_at").dropDuplicates(keys)
    out = deliveries.join(findings, keys, "left").join(counts, keys, "left")
    raw = F.coalesce("raw_rows", F.lit(0)).cast("long")
    clean = F.coalesce("clean_rows", F.lit(0)).cast("long")
    errors = F.coalesce("footer_errors", F.lit(0)).cast("long")
    return out.select(
        "source_file",
        "delivery",
        "trip_month",
        "landed_at",
        errors.alias("footer_errors"),
        F.coalesce("footer_warnings", F.lit(0)).cast("long").alias("footer_warnings"),
        raw.alias("raw_rows"),
        clean.alias("clean_rows"),
        (raw - clean).alias("rejected_rows"),
        (errors == 0).alias("loadable"),
    )
