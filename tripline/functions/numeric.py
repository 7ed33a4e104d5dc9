"""Numeric conversions with the rounding rules of the trip tables.

* Doubles become decimals the way a SQL ``double -> numeric`` cast does: first
  to 15 significant digits, then rounded half away from zero. Taking 15
  digits first absorbs binary noise, so ``(0.01 + 0.06) / 2`` rounds to 0.04
  and a median of 12.344999999999999 rounds to 12.35.
* Narrowing casts fail loudly on overflow whatever the session's ANSI mode,
  because a silently nulled id or count would corrupt reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal wide enough to hold any double that can still fit the target
# columns after rounding (money is below 10^8, everything else below 10^3).
_WIDE = "decimal(38,18)"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def fifteen_digits(c: Column) -> Column:
    """A double as a decimal rounded to 15 significant digits, through its scientific notation.

    NULL for values that are not finite or too large for the decimal.
    """
    return F.format_string("%.14e", c).try_cast(_WIDE)


def round_double(c: Column, places: int, precision: int = 18) -> Column:
    """Round a double half away from zero after taking 15 significant digits.

    Returns ``decimal(precision, places)``; non-finite values give NULL. Exact for
    ``|x * 10^places|`` up to 10^11, far beyond all trip columns.

    With ``y = x * 10^places``, the nearest integer to ``y`` is the answer unless ``y`` is
    close to a midpoint. The margin of 0.001 covers the error of the multiplication (half an
    ulp of ``y``) and the shift of the 15-digit step (5e-15 of ``|y|``). Only values within it
    take the exact route (``fifteen_digits``). The terms are few, because Spark generates one
    method for all columns of a projection, and the JVM compiles none of over 8,000 bytes.
    """
    target = f"decimal({precision},{places})"
    factor = F.lit(float(10**places))
    y = c * factor
    nearest = F.rint(y)
    # A comparison with NaN holds, so that values that are not finite take the exact route too.
    near_midpoint = F.abs(y - nearest) >= F.lit(0.499)
    return F.when(near_midpoint, fifteen_digits(c).cast(target)).otherwise((nearest / factor).cast(target))


def round_decimal(c: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP on decimals)."""
    return F.round(c, places)


def money_decimal(c: Column, what: str) -> Column:
    """A money double as DECIMAL(10,2), rounded as ``round_double``.

    A value too large for the column raises, whatever the ANSI mode; the
    bound is tested on the double so the rounding runs once.
    """
    too_large = F.abs(c) >= F.lit(99_999_999.995)
    return F.when(
        too_large & ~F.isnan(c), F.raise_error(F.lit(f"{what} out of range"))
    ).otherwise(round_double(c, 2, 10))


def to_smallint(c: Column, what: str) -> Column:
    """Integral value to SMALLINT, raising on overflow."""
    return F.when((c < -32768) | (c > 32767), F.raise_error(F.lit(f"{what} out of smallint range"))).otherwise(c.cast("short"))


def to_smallint_rounded(c: Column, what: str) -> Column:
    """Double to SMALLINT, rounding half to even first (1.5 and 2.5 give 2)."""
    return to_smallint(F.rint(c), what)
