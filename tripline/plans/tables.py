"""Named input tables of a landing folder.

A landing folder holds one Parquet dataset per table: ``taxi_trips``,
``trip_corrections``, ``taxi_zones``, ``landed_files`` and ``file_columns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.constraints import MONEY_FLAG, assign_trip_id, money_not_finite_flag
from tripline.operators.gates import clean_trips
from tripline.schemas import SOURCE_ROW
from tripline.sources.landed import conform_raw_rows, with_source_row
from tripline.sources.zones import scan_zone_csv


class TripTables:
    """Reads the landing folder's tables and their standard derivations."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A pattern for streaming reads, which matches a table of one file and one of many alike."""
        return f"{self.folder}/{name}.parque[t]"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_trips(self) -> DataFrame:
        """``taxi_trips`` in the raw layout."""
        return conform_raw_rows(self.table("taxi_trips"))

    def raw_trips_positioned(self, name: str = "taxi_trips") -> DataFrame:
        """Raw rows plus ``source_row``, their stable position in their file."""
        return conform_raw_rows(with_source_row(self.table(name)), keep=(SOURCE_ROW,))

    def clean_trips(self) -> DataFrame:
        return clean_trips(self.raw_trips())

    def clean_trips_with_ids(self, money_flag: bool = False) -> DataFrame:
        raw = self.raw_trips_positioned()
        if money_flag:
            raw = raw.withColumn(MONEY_FLAG, money_not_finite_flag())
        keep = (SOURCE_ROW, MONEY_FLAG) if money_flag else (SOURCE_ROW,)
        return assign_trip_id(clean_trips(raw, keep=keep))

    def zones(self) -> DataFrame:
        return scan_zone_csv(self.table("taxi_zones"))

    def landed_files(self) -> DataFrame:
        return self.table("landed_files").dropDuplicates(["source_file", "delivery"])

    def file_columns(self) -> DataFrame:
        return self.table("file_columns").dropDuplicates(["source_file", "delivery", "position"])

    def delivery_rows(self) -> DataFrame:
        """Raw rows of every delivery with ``delivery`` and ``source_row``.

        First deliveries are in ``taxi_trips``, second ones in
        ``trip_corrections``.
        """
        first = self.raw_trips_positioned("taxi_trips").withColumn("delivery", F.lit(1))
        second = self.raw_trips_positioned("trip_corrections").withColumn("delivery", F.lit(2))
        return first.unionByName(second)
