"""Column expressions shared by several jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def half_up_count_value(n: int, fraction: float) -> int:
    """``floor(n * fraction + 0.5)``: the size of a top fraction, with x.5 rounding up."""
    import math
    return int(math.floor(float(n) * float(fraction) + 0.5))


def round_half_even(x: Column, digits: int = 3) -> Column:
    """Round a double to ``digits`` places, ties to even, the way a NumPy
    ``round`` does it (scale, ``rint``, unscale).  Adding 0.0 turns a negative
    zero into 0.0."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def sign(x: Column) -> Column:
    """-1, 0 or 1 as an int."""
    return F.signum(x).cast("int")
