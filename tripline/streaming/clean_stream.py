"""Clean raw trip rows continuously as landed files arrive.

A file-source stream over the landing folder feeds the same gates and
projection as the batch ``clean_trips``; the Parquet file sink commits each
micro-batch in its metadata log together with the checkpoint, so a restart
neither loses nor repeats a row. The output is append-only.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.gates import clean_trips
from tripline.sources.landed import conform_raw_rows


def start_clean_trips_stream(
    spark: SparkSession,
    landing_path: str,
    schema: T.StructType,
    output_path: str,
    checkpoint_path: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what is there and stops.

    ``schema`` is the landed files' schema (streaming sources need one up
    front); ``file_glob`` restricts which files of the folder are read.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing_path)
    cleaned = clean_trips(conform_raw_rows(landed))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_path)
