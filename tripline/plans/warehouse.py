"""The trip warehouse: raw and clean rows, the parts of reports, and the log that says which of them are current.

Everything lies as Parquet under one root. A load never touches rows that readers may use:

* Each write puts its rows into a folder of its own, ``load=<id>``, below the table's folder.
* ``raw/load_registry`` is an append-only log. Each entry is one small file, which appears in
  one step. It gives the new state of landed files and names the folders that hold their
  current raw and clean rows. Until a load's entry is there, readers see the old rows;
  from then on, all of the new ones.

A file's state is its latest log entry's; what an entry leaves null stays as it was. Entries
are ordered by a number and, where two writers took the same one, by their ids, so that all
readers agree on one history, and a file's registry row and rows come from the same load.

Folders that no file points to any more stay until somebody removes them: a query that began
before a load still reads them. ``unused_loads`` lists them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.schemas import CLEAN_SCHEMA, RAW_SCHEMA, SOURCE_ROW, TRIP_ID, ZONE_SCHEMA

LOAD = "load"
STATE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("raw_load", T.StringType()),
        T.StructField("clean_load", T.StringType()),
    ]
)
REGISTRY_LOG_SCHEMA = T.StructType([*STATE_SCHEMA.fields, T.StructField("seq", T.LongType())])
DELIVERY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
# A log row with this status removes the file's registry row (a first load
# that failed leaves no row).
RETRACTED = "retracted"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return d.rstrip("/")


@dataclass(frozen=True)
class StoredTable:
    """One table of load folders: where it lies, its columns, and which of a file's loads it follows."""

    folder: str
    schema: T.StructType
    follows: str
    partitioned: bool = True


class Warehouse:
    """Raw and clean trips under ``root``; SQL names are in the databases ``<namespace>_raw`` and ``<namespace>_clean``."""

    RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields if f.name != "source_file"] + [SOURCE_ROW, "source_file"]
    CLEAN_COLUMNS = [TRIP_ID] + [f.name for f in CLEAN_SCHEMA.fields]
    RAW = StoredTable(
        "raw/yellow_trips",
        T.StructType(
            [f for f in RAW_SCHEMA.fields if f.name != "source_file"]
            + [T.StructField(SOURCE_ROW, T.LongType()), T.StructField("source_file", T.StringType())]
        ),
        "raw_load",
    )
    CLEAN = StoredTable("clean/trips", T.StructType([T.StructField(TRIP_ID, T.LongType()), *CLEAN_SCHEMA.fields]), "clean_load")

    def __init__(self, spark: SparkSession, root: str, namespace: str = "trips"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_db = f"{namespace}_raw"
        self.clean_db = f"{namespace}_clean"
        self.log_path = f"{self.root}/raw/load_registry"
        self.zones_table = f"{self.clean_db}.zones"
        self.delivery_table = f"{self.raw_db}.delivery_log"
        self._create()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's checkpoint folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{checkpoint_root(spark)}/{prefix}-{tag}", namespace=f"trips_{tag}")

    # -- layout -----------------------------------------------------------
    def _create(self) -> None:
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS {self.raw_db} LOCATION {_sql_string(self.root + '/raw')}")
        sql(f"CREATE DATABASE IF NOT EXISTS {self.clean_db} LOCATION {_sql_string(self.root + '/clean')}")
        for name, schema, leaf in (
            (self.zones_table, ZONE_SCHEMA, "clean/zones"),
            (self.delivery_table, DELIVERY_LOG_SCHEMA, "raw/delivery_log"),
        ):
            location = f"{self.root}/{leaf}"
            existed = self.spark.catalog.tableExists(name)
            sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION {_sql_string(location)}")
            if existed:
                self._check_location(name, location)
        # An entry without rows, so that the log can be read from the start.
        self.spark.createDataFrame([], REGISTRY_LOG_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{self.log_path}/entry=start")

    def _check_location(self, name: str, location: str) -> None:
        """A name already registered must point at this warehouse's folder."""
        loc = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        if loc is not None and not loc[1].rstrip("/").endswith(location.rstrip("/").split(":", 1)[-1]):
            raise ValueError(f"table {name} already points at {loc[1]}, not {location}")

    def publish(self) -> None:
        """Give SQL users the current rows as the views ``<ns>_raw.yellow_trips`` and ``<ns>_clean.trips``.

        A view shows the loads that were current when it was made; publish again after loading.
        """
        for name, table in ((f"{self.raw_db}.yellow_trips", self.RAW), (f"{self.clean_db}.trips", self.CLEAN)):
            places = ", ".join(_sql_string(f"{load}/{file}") for load, file in self._places(table))
            columns = ", ".join(f"CAST({f'`{f.name}`' if places else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema)
            rows = f"FROM parquet.`{self.root}/{table.folder}` WHERE concat({LOAD}, '/', source_file) IN ({places})" if places else "WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} {rows}")

    # -- reads ------------------------------------------------------------
    # Each call plans a fresh read of what is current. A frame made before a load goes on
    # reading the rows that were current then.
    def raw(self) -> DataFrame:
        return self.current(self.RAW)

    def clean(self) -> DataFrame:
        return self.current(self.CLEAN)

    def zones(self) -> DataFrame:
        return self.spark.table(self.zones_table)

    def registry_log(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*REGISTRY_LOG_SCHEMA.fields, T.StructField("entry", T.StringType())])).parquet(self.log_path)

    def states(self) -> DataFrame:
        """Per landed file ever seen: its registry fields and the loads that hold its current rows."""
        when = F.struct("seq", "entry")
        state = F.struct("status", "row_count", "started_at", "completed_at")
        latest = lambda value, told: F.max_by(F.when(told.isNotNull(), value), F.when(told.isNotNull(), when))
        return self.registry_log().groupBy("source_file").agg(
            latest(state, F.col("status")).alias("state"),
            latest(F.col("raw_load"), F.col("raw_load")).alias("raw_load"),
            latest(F.col("clean_load"), F.col("clean_load")).alias("clean_load"),
        ).select("source_file", "state.*", "raw_load", "clean_load")

    def registry(self) -> DataFrame:
        """Current state per file: ``source_file, status, row_count, started_at, completed_at``."""
        return self.states().where(F.col("status") != RETRACTED).select(
            "source_file", "status", "row_count", "started_at", "completed_at"
        )

    def _places(self, table: StoredTable) -> list[tuple[str, str]]:
        """The current (load, file) pairs of a table: one for each landed file."""
        found = self.states().where(F.col(table.follows).isNotNull()).select(table.follows, "source_file")
        return sorted(map(tuple, found.collect()))

    def current(self, table: StoredTable) -> DataFrame:
        """The rows of a table that the log names as current."""
        return self.rows_at(table, self._places(table))

    def rows_at(self, table: StoredTable, places: list[tuple[str, str]]) -> DataFrame:
        """The rows of some files as certain loads wrote them: ``places`` has (load, file) pairs."""
        if not places:
            return self.spark.createDataFrame([], table.schema)
        wanted = F.concat(LOAD, F.lit("/"), "source_file").isin([f"{load}/{file}" for load, file in places])
        return self.of_loads(table, sorted({load for load, _ in places})).where(wanted).drop(LOAD)

    def of_loads(self, table: StoredTable, loads: list[str]) -> DataFrame:
        """All rows that some loads wrote, current or not, with ``load``."""
        base = f"{self.root}/{table.folder}"
        schema = T.StructType([*table.schema.fields, T.StructField(LOAD, T.StringType())])
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{LOAD}={load}" for load in loads])

    def unused_loads(self) -> list[str]:
        """Folders of rows that no landed file points to: replaced ones, and those of loads that failed or still run."""
        folders = []
        for table in (self.RAW, self.CLEAN):
            base = f"{self.root}/{table.folder}"
            used = {load for load, _ in self._places(table)}
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{LOAD}=*")
            found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
            folders += [str(f.getPath()) for f in found if f.getPath().getName().removeprefix(f"{LOAD}=") not in used]
        return sorted(folders)

    # -- writes -----------------------------------------------------------
    def write(self, table: StoredTable, rows: DataFrame, sort: tuple[str, ...] = (), load: str | None = None) -> tuple[str, int]:
        """Write rows into a new load folder, which no reader uses until the log names it.

        Returns the load's id and how many rows the write itself counted. Rows are stored from
        where they are, without a shuffle: each task writes one Parquet file for each landed file
        that it has rows of. Rows read from landed files or from this warehouse lie together by
        file. Within a Parquet file they are sorted by ``sort``, so that the scan can skip row groups.
        """
        load = load or f"l{uuid.uuid4().hex}"
        rows = rows.select(*[f.name for f in table.schema])
        if sort:
            rows = rows.sortWithinPartitions("source_file", *sort)
        # Counted in the tasks that write, so that a repeated task counts once.
        seen = Observation()
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = rows.write.partitionBy("source_file") if table.partitioned else rows.write
        writer.parquet(f"{self.root}/{table.folder}/{LOAD}={load}")
        return load, seen.get["rows"]

    def append_registry(self, states: DataFrame) -> None:
        """Add one entry to the log; columns that ``states`` lacks stay as they are.

        The entry's number is one above the largest there is. Writers that take the same number
        write different files, so neither stops or undoes the other.
        """
        last = self.registry_log().agg(F.max("seq")).first()[0]
        columns = [
            (F.col(f.name) if f.name in states.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA
        ]
        seq = F.lit(0 if last is None else last + 1).cast("long").alias("seq")
        states.select(*columns, seq).coalesce(1).write.parquet(f"{self.log_path}/entry=e{uuid.uuid4().hex}")

    def state_rows(self, rows: list[tuple]) -> DataFrame:
        """Log rows from driver-side tuples (one per file), which may end early."""
        width = len(STATE_SCHEMA)
        return self.spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], STATE_SCHEMA)


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
