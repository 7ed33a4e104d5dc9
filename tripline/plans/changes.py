"""Why trips are lost, repeated or changed between deliveries, and which loads need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.gates import GATES
from tripline.plans.warehouse import Warehouse
from tripline.schemas import RAW_COLUMNS


def rejection_reasons(raw: DataFrame) -> DataFrame:
    """Per file and gate: rows that fail the gate, and rows for which it is the first that they fail.

    One aggregate over the raw rows; gates without a rejected row are listed with zeros.
    """
    fails = {name: ~F.coalesce(gate(), F.lit(False)) for name, gate in GATES.items()}
    first = F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in fails.items()])
    judged = raw.select("source_file", first.alias("first"), *[failed.alias(name) for name, failed in fails.items()])
    counts = judged.groupBy("source_file").agg(
        *[
            F.struct(
                F.lit(name).alias("gate"),
                F.count_if(F.col(name)).alias("failed_rows"),
                F.count_if(F.col("first") == name).alias("first_failed_rows"),
            ).alias(name)
            for name in GATES
        ]
    )
    return counts.select("source_file", F.explode(F.array(*GATES)).alias("found")).select("source_file", "found.*")


def deduplicated_trips(clean: DataFrame) -> DataFrame:
    """Each clean trip once, under the first file that holds it, with its number of ``copies``."""
    trip = [c for c in clean.columns if c != "source_file"]
    return clean.groupBy(*trip).agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies"))


def redelivery_changes(landed_files: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Raw rows whose number of copies differs between a file's first and second delivery.

    ``first`` and ``second`` are the raw rows of each delivery. A corrected trip shows as
    one row gone and one row new. Files that were delivered once are left out.
    """
    deliveries = landed_files.groupBy("source_file").agg(F.collect_set("delivery").alias("seen"))
    again = deliveries.where(F.array_contains("seen", 1) & F.array_contains("seen", 2)).select("source_file")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = first.select(*RAW_COLUMNS, one.alias("before"), none.alias("after")).unionByName(
        second.select(*RAW_COLUMNS, none.alias("before"), one.alias("after"))
    )
    copies = rows.join(again, "source_file", "left_semi").groupBy(*RAW_COLUMNS)
    counted = copies.agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
    return counted.where("copies_before <> copies_after")


def load_audit(wh: Warehouse, landed_files: DataFrame) -> DataFrame:
    """Registry state of each first delivery next to the rows stored for it.

    ``needs_attention`` marks files that are not completed, whose stored raw rows differ
    from what the registry says, or of which no clean row is stored.
    """
    files = landed_files.where("delivery = 1").select("source_file").distinct()
    raw = wh.raw().groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = wh.clean().groupBy("source_file").agg(F.count(F.lit(1)).alias("clean_rows"))
    states = wh.registry().select("source_file", "status", "row_count")
    found = files.join(states, "source_file", "left").join(raw, "source_file", "left").join(clean, "source_file", "left")
    found = found.fillna(0, ["raw_rows", "clean_rows"])
    fine = (F.col("status") == "completed") & (F.col("row_count") == F.col("raw_rows"))
    fine &= (F.col("raw_rows") == 0) | (F.col("clean_rows") > 0)
    return found.withColumn("needs_attention", ~F.coalesce(fine, F.lit(False)))
