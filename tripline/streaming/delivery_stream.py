"""Ingest landed file deliveries as a stream.

Each micro-batch of delivery records (``source_file, delivery, landed_at``)
is handled with ``foreachBatch``: deliveries are applied in ``landed_at``
order, a delivery whose footer has errors loads nothing and marks its file
``failed``, and a passing delivery replaces its file's raw and clean
partitions. Within a batch only the last passing delivery of a file needs
writing, so a batch is a few bulk Spark jobs, not one per delivery.

Exactly once: replacing partitions is idempotent and the delivery log is
read de-duplicated, so when Spark replays a micro-batch after a restart the
end state is unchanged, and the checkpoint keeps committed batches from
being handed over again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripline.plans import loading
from tripline.plans.warehouse import Warehouse, now
from tripline.sources.drift import footer_errors

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("trip_month", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content_sha256", T.StringType()),
    ]
)


def process_deliveries(
    wh: Warehouse, batch: DataFrame, footers: DataFrame, rows: DataFrame, batch_id: int = 0
) -> None:
    """Apply one batch of deliveries in ``landed_at`` order.

    ``footers`` hold ``file_columns`` rows of every delivery; ``rows`` the raw
    rows of every delivery with ``source_file, delivery, source_row``.
    """
    spark = batch.sparkSession
    # One row per delivery of this batch: metadata only.
    deliveries = batch.select("source_file", "delivery", "landed_at").dropDuplicates(["source_file", "delivery"])
    bad = footer_errors(footers.join(deliveries.select("source_file", "delivery"), ["source_file", "delivery"], "left_semi"))
    described = footers.select("source_file", "delivery").distinct().withColumn("_described", F.lit(True))
    marked = (
        deliveries.join(bad.withColumn("_bad", F.lit(True)), ["source_file", "delivery"], "left")
        .join(described, ["source_file", "delivery"], "left")
        .select(
            "source_file",
            "delivery",
            "landed_at",
            (F.coalesce("_bad", F.lit(False)) | F.col("_described").isNull()).alias("bad"),
        )
    )
    # What earlier batches loaded stays if it landed later than a delivery of this batch.
    newest = (
        spark.table(wh.delivery_table)
        .where((F.col("outcome") == "passed") & (F.col("batch_id") != batch_id))
        .groupBy("source_file")
        .agg(F.max(F.struct("landed_at", "delivery")).alias("_newest"))
    )
    order = Window.partitionBy("source_file").orderBy(F.col("landed_at").desc(), F.col("delivery").desc())
    current = marked.join(newest, "source_file", "left").where(
        F.col("_newest").isNull() | (F.struct("landed_at", "delivery") > F.col("_newest"))
    )
    ranked = current.withColumn("_last", F.row_number().over(order) == 1)
    passing = ranked.where(~F.col("bad")).withColumn(
        "_pick", F.row_number().over(order) == 1
    ).where("_pick")
    chosen = [(r["source_file"], r["delivery"]) for r in passing.collect()]
    last_failed = [r["source_file"] for r in ranked.where(F.col("_last") & F.col("bad")).collect()]

    if chosen:
        pairs = spark.createDataFrame(chosen, "source_file string, delivery int")
        # One row per file of the batch goes to all tasks, so that the trips stay where they are.
        chosen_rows = rows.join(F.broadcast(pairs), ["source_file", "delivery"], "left_semi")
        chosen_footers = footers.join(pairs, ["source_file", "delivery"], "left_semi")
        files = sorted({f for f, _ in chosen})
        out = loading.process_files(
            wh, files, chosen_footers, chosen_rows, force=True, stop_at_first_failure=False
        )
        for f in out.failed:
            if f not in last_failed:
                last_failed.append(f)
    if last_failed:
        current = {r["source_file"]: r for r in wh.registry().where(F.col("source_file").isin(last_failed)).collect()}
        stamp = now()
        wh.append_registry(
            wh.state_rows(
                [
                    (f, "failed", current[f]["row_count"] if f in current else None,
                     current[f]["started_at"] if f in current else stamp,
                     current[f]["completed_at"] if f in current else None)
                    for f in last_failed
                ]
            )
        )
    outcome = F.when(F.col("bad"), F.lit("rejected")).otherwise(F.lit("passed"))
    marked.select(
        "source_file", "delivery", F.col("landed_at").cast("timestamp"), outcome.alias("outcome"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    ).coalesce(1).write.insertInto(wh.delivery_table)


def start_delivery_stream(
    wh: Warehouse,
    deliveries_path: str,
    footers: Callable[[], DataFrame],
    rows: Callable[[], DataFrame],
    checkpoint_path: str,
    *,
    file_glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream delivery records from ``deliveries_path`` into the warehouse.

    ``footers`` and ``rows`` read the tables of footer columns and raw rows anew for each
    batch, so that they hold what landed since the stream began.
    """
    spark: SparkSession = wh.spark
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(deliveries_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_deliveries(wh, batch, footers(), rows(), batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_state(wh: Warehouse) -> DataFrame:
    """Per file seen: ``source_file, last_delivery, raw_rows, clean_rows, status``."""
    log = wh.spark.table(wh.delivery_table).dropDuplicates(["source_file", "delivery"])
    loaded = (
        log.where(F.col("outcome") == "passed")
        .groupBy("source_file")
        .agg(F.max_by("delivery", F.struct("landed_at", "delivery")).alias("last_delivery"))
    )
    seen = log.select("source_file").distinct()
    state = loading.file_state(wh).select("source_file", "status", "raw_rows", "clean_rows")
    out = seen.join(loaded, "source_file", "left").join(state, "source_file", "left")
    # A file whose loaded delivery later failed keeps that delivery's rows.
    return out.select(
        "source_file",
        F.col("last_delivery").cast("int").alias("last_delivery"),
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce("status", F.lit("failed")).alias("status"),
    )
