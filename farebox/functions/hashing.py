"""Content hashes of rows, for samples that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, always in plain notation.

    Spark prints doubles with their shortest digits, but switches to scientific
    notation outside [1e-3, 1e7); those values are rewritten in plain form.
    """
    s = x.cast("string")
    plain = F.regexp_replace(x.try_cast("decimal(38,12)").cast("string"), r"(\.\d*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when(s.contains("E"), F.coalesce(plain, s)).otherwise(s)


# Fields of a trip's content key, in order: integers print as digits, doubles as decimal text.
KEY_INTEGERS = ("PULocationID", "trip_time")
KEY_ORDER = ("PULocationID", "trip_miles", "trip_time", "tips", "driver_pay")


def trip_key(seed: int, ts: str = "pickup_datetime") -> Column:
    """'{seed}:' then the pickup time (yyyy-MM-dd HH:mm:ss) and the trip measures, joined by '|'."""
    def text(c: str) -> Column:
        return F.col(c).cast("string") if c in KEY_INTEGERS else decimal_text(F.col(c))

    fields = [F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss")] + [text(c) for c in KEY_ORDER]
    return F.concat(F.lit(f"{seed}:"), F.concat_ws("|", *fields))


def md5_unit(key: Column) -> Column:
    """The first 8 hex digits of MD5(key) as an unsigned 32-bit integer (bigint)."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
