"""Per-trip earnings expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600.0


def earnings(pay: Column, tips: Column) -> Column:
    """Driver pay plus tips, rounded half away from zero to cents."""
    return F.round(pay + tips, 2)


def earnings_per_hour(pay: Column, tips: Column, seconds: Column) -> Column:
    """(pay + tips) / (seconds / 3600), from the unrounded sum, rounded to cents.

    A zero duration gives NULL rather than an error, whatever the ANSI setting.
    """
    hours = F.try_divide(seconds, F.lit(SECONDS_PER_HOUR))
    return F.round(F.try_divide(pay + tips, hours), 2)


def log1p(x: Column) -> Column:
    """ln(1 + x); NULL when x is NULL or not above -1."""
    return F.log1p(x)
