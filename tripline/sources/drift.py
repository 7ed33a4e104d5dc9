"""Schema-drift audit of landed files' footers.

Each footer is checked by exact, case-sensitive column name against the 19
required source columns. Missing names are errors, unknown names warnings;
``airport_fee`` satisfies ``Airport_fee`` and ``cbd_congestion_fee`` is
allowed silently. A file carrying both airport-fee spellings is an error,
because its rows would hold two columns of one name. Physical types are not
checked: ``conform_raw_rows`` casts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.schemas import AIRPORT_FEE, AIRPORT_FEE_OLD, REQUIRED_SOURCE_COLUMNS, SILENTLY_ALLOWED

FINDING_SCHEMA = "source_file string, delivery int, column_name string, finding string, severity string"


def check_schema_drift(footers: DataFrame) -> DataFrame:
    """One row per finding of each (source_file, delivery) footer.

    ``footers`` has ``source_file, delivery, position, column_name``.
    Output: ``source_file, delivery, column_name, finding, severity`` with
    findings ``missing``/``both_airport_fee`` (error) and ``unexpected``
    (warning). A footer without findings gives no row.
    """
    cols = footers.select("source_file", "delivery", "position", "column_name").dropDuplicates(
        ["source_file", "delivery", "position"]
    )
    # One small array per footer: a file has tens of columns.
    present = cols.groupBy("source_file", "delivery").agg(F.collect_set("column_name").alias("names"))
    required = F.array(*[F.lit(n) for n in REQUIRED_SOURCE_COLUMNS])
    has_old = F.array_contains("names", AIRPORT_FEE_OLD)
    has_new = F.array_contains("names", AIRPORT_FEE)
    missing = F.array_except(required, F.col("names"))
    missing = F.when(has_old, F.array_remove(missing, AIRPORT_FEE)).otherwise(missing)
    missing_rows = present.select(
        "source_file",
        "delivery",
        F.explode(missing).alias("column_name"),
        F.lit("missing").alias("finding"),
        F.lit("error").alias("severity"),
    )
    both_rows = present.where(has_old & has_new).select(
        "source_file",
        "delivery",
        F.lit(AIRPORT_FEE).alias("column_name"),
        F.lit("both_airport_fee").alias("finding"),
        F.lit("error").alias("severity"),
    )
    known = REQUIRED_SOURCE_COLUMNS + SILENTLY_ALLOWED
    unexpected_rows = (
        cols.where(~F.col("column_name").isin(known))
        .select(
            "source_file",
            "delivery",
            "column_name",
            F.lit("unexpected").alias("finding"),
            F.lit("warning").alias("severity"),
        )
        .distinct()
    )
    return missing_rows.unionByName(both_rows).unionByName(unexpected_rows)


def footer_errors(footers: DataFrame) -> DataFrame:
    """``source_file, delivery`` of footers with at least one error."""
    return (
        check_schema_drift(footers)
        .where(F.col("severity") == "error")
        .select("source_file", "delivery")
        .distinct()
    )
