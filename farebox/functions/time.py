"""Calendar parts of a wall-clock timestamp.

Every expression here works on ``timestamp_ntz`` values without any time-zone
conversion, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """The timestamp truncated to the start of its hour, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def time_features(ts: str = "pickup_datetime") -> dict[str, Column]:
    """day_of_week (Sunday = 1), hour_of_day, month, pickup_hour and pickup_date."""
    c = F.col(ts)
    return {
        "day_of_week": F.dayofweek(c),
        "hour_of_day": F.hour(c),
        "month": F.month(c),
        "pickup_hour": hour_bucket(c),
        "pickup_date": F.to_date(c),
    }
