"""Trip measures derived from timestamps, distance and file lineage.

Timestamps are wall-clock (``timestamp_ntz``), so no session time zone or
daylight-saving shift can change a duration, an hour or a month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.numeric import round_double

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def duration_micros(pickup: Column, dropoff: Column) -> Column:
    """Exact microseconds from pickup to dropoff; NULL if either is missing."""
    return F.timestamp_diff("MICROSECOND", pickup, dropoff)


def duration_minutes(micros: Column) -> Column:
    """Duration in minutes, exact, rounded half away from zero to 2 places.

    Integer arithmetic on microseconds gives the hundredths of a minute
    (``(|us| * 100 + 30,000,000) div 60,000,000``, sign restored); a whole
    number of hundredths converts to DECIMAL(8,2) exactly. Valid for
    durations below about 29 years.
    """
    scaled = F.abs(micros).cast("long") * 100 + F.lit(MICROS_PER_MINUTE // 2)
    # Exact integer division: subtract the remainder, then divide a multiple.
    whole = ((scaled - F.pmod(scaled, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)).cast("long")
    hundredths = F.signum(micros).cast("long") * whole
    return (hundredths / F.lit(100.0)).cast("decimal(8,2)")


def hours_between(micros: Column) -> Column:
    """Duration in hours as a double, NULL unless the duration is positive."""
    return F.when(micros > 0, micros.cast("double") / F.lit(float(MICROS_PER_HOUR)))


def speed_mph(distance: Column, micros: Column) -> Column:
    """Unrounded miles per hour in double precision; NULL unless time moved."""
    return distance / hours_between(micros)


def rounded_speed_mph(distance: Column, micros: Column) -> Column:
    return round_double(speed_mph(distance, micros), 2, 6)


def pickup_hour(ts: Column) -> Column:
    """Hour of day 0-23 of a wall-clock timestamp, all dates pooled."""
    return F.hour(ts)


def pickup_month(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def late_flag(duration_min: Column, median: Column, factor: float) -> Column:
    """True when the duration is strictly above ``factor`` times the median."""
    return duration_min.cast("double") > median * F.lit(factor)


# A landed file is named ``yellow_tripdata_YYYY-MM.parquet`` or ``..._YYYY-MM_NNN.parquet``,
# with a part number of three digits, or of four or five if needed.
_FILE_NAME_PATTERN = r"^yellow_tripdata_(\d{4})-(\d{2})(?:_(\d{3}|[1-7]\d{4}|[1-9]\d{3}))?\.parquet$"
_PARTS_A_MONTH = 80_000
ROW_BITS = 32
_KEY_MASK = (1 << 31) - 1


def file_key(source_file: Column) -> Column:
    """Number of a landed file: ``(year * 12 + month - 1) * 80,000``, and 1 plus its part number if it has one.

    Fits in 31 bits up to the year 2236. Other names give NULL.
    """
    y = F.regexp_extract(source_file, _FILE_NAME_PATTERN, 1)
    m = F.regexp_extract(source_file, _FILE_NAME_PATTERN, 2)
    n = F.regexp_extract(source_file, _FILE_NAME_PATTERN, 3)
    part = F.when(n == "", F.lit(0)).otherwise(n.cast("long") + 1)
    key = (y.cast("long") * 12 + m.cast("long") - 1) * _PARTS_A_MONTH + part
    return F.when((y != "") & (key <= _KEY_MASK), key)


def trip_id(source_file: Column, source_row: Column) -> Column:
    """Stable 64-bit trip id from the file's number and the row's position.

    ``file_key << 32 | source_row`` for regularly named files (up to 2^32
    rows per file). Other names use a 31-bit hash of the name in the negative
    range, so the two kinds never collide; a hash collision between two odd
    names is caught by the ``trip_id_repeated`` constraint before any write.
    """
    key = file_key(source_file)
    hashed = F.xxhash64(source_file).bitwiseAND(F.lit(_KEY_MASK))
    regular = F.shiftleft(key, ROW_BITS) + source_row
    odd = -(F.shiftleft(hashed, ROW_BITS) + source_row) - 1
    return F.when(key.isNotNull(), regular).otherwise(odd)
