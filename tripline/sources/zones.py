"""The zone lookup: location id -> borough, zone and service zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.numeric import to_smallint
from tripline.schemas import CSV_NULL_TOKENS


def null_tokens_to_null(c: Column) -> Column:
    """Empty text and the CSV null tokens become NULL; all else is untouched."""
    tokens = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS + [""]])
    return F.when(F.array_contains(tokens, c), F.lit(None).cast("string")).otherwise(c)


def scan_zone_csv(df: DataFrame) -> DataFrame:
    """Type a zone lookup read from its CSV, naming its four columns by position.

    The first column becomes ``location_id`` (SMALLINT), then ``borough``,
    ``zone`` and ``service_zone``. Null tokens become NULL by exact,
    case-sensitive match; other text, blanks and accents included, is kept
    byte for byte. Repeated ids are kept.
    """
    c = df.columns
    if len(c) != 4:
        raise ValueError(f"zone lookup needs 4 columns, got {len(c)}: {c}")
    text = [null_tokens_to_null(F.col(f"`{n}`").cast("string")) for n in c[1:]]
    loc = F.col(f"`{c[0]}`")
    loc_text = null_tokens_to_null(loc.cast("string"))
    return df.select(
        to_smallint(loc_text.cast("long"), "location_id").alias("location_id"),
        text[0].alias("borough"),
        text[1].alias("zone"),
        text[2].alias("service_zone"),
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed zone CSV as text and type it with ``scan_zone_csv``."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return scan_zone_csv(raw)
