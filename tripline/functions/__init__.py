"""Column expressions: exact rounding, strict narrowing casts and trip measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from tripline.functions.numeric import (
    nan_to_null,
    round_decimal,
    round_double,
    money_decimal,
    to_smallint,
    to_smallint_rounded,
    fifteen_digits,
)
from tripline.functions.trip import (
    duration_micros,
    duration_minutes,
    hours_between,
    late_flag,
    pickup_hour,
    pickup_month,
    speed_mph,
    trip_id,
    file_key,
)

__all__ = [
    "nan_to_null",
    "round_decimal",
    "round_double",
    "money_decimal",
    "to_smallint",
    "to_smallint_rounded",
    "fifteen_digits",
    "duration_micros",
    "duration_minutes",
    "hours_between",
    "late_flag",
    "pickup_hour",
    "pickup_month",
    "speed_mph",
    "trip_id",
    "file_key",
]
