"""Landed trip files -> the raw layer.

A landed file keeps its own footer schema: names drift between years
(``airport_fee`` / ``Airport_fee``), integer columns are sometimes stored as
int64, and new columns appear. ``conform_raw_rows`` maps whatever a file has
onto the fixed raw schema by exact name; it never relies on ``mergeSchema``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from tripline.functions.numeric import nan_to_null
from tripline.schemas import (
    AIRPORT_FEE,
    AIRPORT_FEE_OLD,
    RAW_SCHEMA,
    SOURCE_ROW,
    SOURCE_TO_RAW,
)

ROW_BUCKETS = 256
PART_ROWS = 1_000_000


def _source_position(names: list[str], source_name: str) -> int | None:
    """Position of the column a file stores for ``source_name``, matched case-sensitively."""
    if source_name in names:
        return names.index(source_name)
    if source_name == AIRPORT_FEE and AIRPORT_FEE_OLD in names:
        return names.index(AIRPORT_FEE_OLD)
    return None


def conform_raw_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of landed files in the raw layout.

    Renames the 19 source columns to their raw names, casts each to its raw
    type, turns NaN in any double into NULL and keeps ``source_file``. A
    column the input lacks becomes NULL; every other column is dropped except
    those named in ``keep``. Nothing is filtered, so row counts per file are
    unchanged. Timestamps stay wall-clock and text is kept byte for byte.

    Columns are matched by exact name and addressed by position, so names
    that differ only in case (``Airport_fee`` and ``airport_fee``) never
    make a reference ambiguous.
    """
    names = df.columns
    by_position = df.toDF(*[f"_c{i}" for i in range(len(names))])
    out = []
    raw_types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    for source_name, raw_name in SOURCE_TO_RAW.items():
        i = _source_position(names, source_name)
        t = raw_types[raw_name]
        value = F.lit(None).cast(t) if i is None else F.col(f"_c{i}").cast(t)
        if isinstance(t, T.DoubleType):
            value = nan_to_null(value)
        out.append(value.alias(raw_name))
    out.append(F.col(f"_c{names.index('source_file')}").cast("string").alias("source_file"))
    out.extend(F.col(f"_c{names.index(k)}").alias(k) for k in keep)
    return by_position.select(*out)


def with_source_row(df: DataFrame) -> DataFrame:
    """Add ``source_row``: a number of each row that is unique in its landed file.

    It follows from the rows' values alone, so it survives a rewrite of the table into
    other Parquet files. Rows are dealt into buckets by a hash of their values, sorted by
    all columns within a bucket and numbered on from the buckets before, so that no landed
    file has to fit into one task. Of equal rows it doesn't matter which gets which number.

    The rows come gathered by file, ready to be stored: a small file in one task, a large
    one in parts of about ``PART_ROWS`` rows.
    """
    values = [F.col(c) for c in df.columns]
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*values), F.lit(ROW_BUCKETS)).cast("int"))
    sizes = rows.groupBy("source_file", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    so_far = Window.partitionBy("source_file").orderBy("_bucket")
    starts = sizes.select("source_file", "_bucket", "_size", (F.sum("_size").over(so_far) - F.col("_size")).alias("_start"))
    by_bucket = F.map_from_entries(F.collect_list(F.struct("_bucket", "_start")))
    files = starts.groupBy("source_file").agg(
        F.transform(F.sequence(F.lit(0), F.lit(ROW_BUCKETS - 1)), lambda bucket: by_bucket[bucket]).alias("_starts"),
        F.ceil(F.sum("_size") / PART_ROWS).alias("_parts"),
    )
    # One row for each landed file goes to all tasks, so that only the gathering moves the trips.
    # A bucket's first number also tells it from the file's other buckets.
    placed = rows.join(F.broadcast(files), "source_file").select(
        *df.columns,
        F.col("_starts")[F.col("_bucket")].alias("_start"),
        F.floor(F.col("_bucket") * F.col("_parts") / ROW_BUCKETS).cast("int").alias("_part"),
    )
    within = Window.partitionBy("source_file", "_part", "_start").orderBy(*values)
    numbered = placed.repartition("source_file", "_part").withColumn("_place", F.row_number().over(within) - 1)
    return numbered.select(*df.columns, (F.col("_start") + F.col("_place")).alias(SOURCE_ROW))


def file_schemas(spark: SparkSession, paths: list[str]) -> dict[str, T.StructType]:
    """The footer schema of each landed file, by path, with names exactly as the file spells them.

    Tasks read the footers, so that a folder of thousands of files costs one Spark job. Files on
    storage that only Spark can open are read by Spark itself, eight at a time.
    """
    if not paths:
        return {}
    listed = spark.createDataFrame([(path,) for path in paths], "path string")
    tasks = min(len(paths), 4 * spark.sparkContext.defaultParallelism)
    found = {r["path"]: r["footer"] for r in listed.repartition(tasks).mapInPandas(_footers, "path string, footer string").collect()}
    schemas = {path: T.StructType.fromJson(json.loads(footer)) for path, footer in found.items() if footer}
    schemas |= _schemas_through_spark(spark, [path for path in paths if path not in schemas])
    return {path: schemas[path] for path in paths}


def _footers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The schema of each file as JSON, or null if this task can't open its storage or knows no such type."""

    def read(path: str) -> str | None:
        try:
            store, name = FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")
            with store.open_input_file(name) as file:
                footer = from_arrow_schema(pq.read_schema(file), prefer_timestamp_ntz=True).json()
                return None if '"void"' in footer else footer
        except (pa.ArrowException, OSError, PySparkException):
            return None

    for frame in frames:
        yield frame.assign(footer=pd.Series([read(path) for path in frame["path"]], dtype=object))


def _schemas_through_spark(spark: SparkSession, paths: list[str]) -> dict[str, T.StructType]:
    """Names that differ only in case are told apart, so a file with two spellings of one column can be audited."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    with ThreadPoolExecutor(8) as pool:
        return dict(zip(paths, pool.map(lambda path: exact.read.parquet(path).schema, paths), strict=True))


def read_landed_files(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """Read landed trip files, one physical Parquet file per landed file.

    ``schemas`` comes from :func:`file_schemas`. Files of one schema are one scan (a union
    of a handful of scans, not one per file); each group is conformed on its own, so mixed
    physical types never meet in one read. ``source_file`` is the file's base name and
    ``source_row`` its row index.
    """
    by_schema: dict[str, list[str]] = {}
    for path, schema in schemas.items():
        by_schema.setdefault(schema.json(), []).append(path)
    out = spark.createDataFrame([], T.StructType([*RAW_SCHEMA.fields, T.StructField(SOURCE_ROW, T.LongType())]))
    for group in by_schema.values():
        scan = spark.read.schema(schemas[group[0]]).parquet(*group)
        scan = scan.select(
            "*",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        )
        out = out.unionByName(conform_raw_rows(scan, keep=(SOURCE_ROW,)))
    return out


def footer_rows(spark: SparkSession, schemas: dict[str, T.StructType], delivery: int = 1) -> DataFrame:
    """The footer schemas of landed files as ``file_columns`` rows.

    One row per column: ``source_file, delivery, position, column_name, physical_type``.
    """
    rows = [
        (path.rstrip("/").rsplit("/", 1)[-1], delivery, i, f.name, f.dataType.simpleString())
        for path, schema in schemas.items()
        for i, f in enumerate(schema.fields)
    ]
    schema = "source_file string, delivery int, position int, column_name string, physical_type string"
    return spark.createDataFrame(rows, schema)
