"""Context joins: hourly weather and the public-holiday flag."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import hour_bucket
from farebox.operators.joins import bounded_broadcast

log = logging.getLogger(__name__)


def repeated_hours(weather: DataFrame, key: str = "datetime") -> DataFrame:
    """Weather hours that occur more than once, with their row counts."""
    return weather.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def join_hourly(trips: DataFrame, weather: DataFrame, ts: str = "pickup_datetime", key: str = "datetime",
                hour_col: str = "pickup_hour", check_unique: bool = False) -> DataFrame:
    """Left-join weather on the pickup time truncated to its hour; keeps both keys.

    A trip without a weather hour keeps NULL weather; an hour with two weather
    rows gives two rows. With ``check_unique`` the number of repeated hours is logged.
    """
    if check_unique:
        hours, first, last = repeated_hours(weather, key).agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
        if hours:
            log.warning("%d weather hours are not unique, from %s to %s", hours, first, last)
    if hour_col not in trips.columns:
        trips = trips.withColumn(hour_col, hour_bucket(F.col(ts)))
    side = bounded_broadcast(weather)
    return trips.join(side, trips[hour_col] == side[key], "left")


def join_last_known(trips: DataFrame, weather: DataFrame, columns: Sequence[str], ts: str = "pickup_datetime", key: str = "datetime",
                    max_age: int = 3) -> DataFrame:
    """Add the latest weather row at or before each trip, ``key`` and ``columns``; null if it is over ``max_age`` hours old.

    Rows with a null in ``key`` do not count; of several at the same time the lowest by ``columns`` is taken, whole. No trip
    is repeated or lost. Every weather row is listed under the clock hours it can serve, so this is a plain equi-join.
    """
    age = F.make_interval(hours=F.lit(max_age))
    rows = weather.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*columns)).alias("_row")).select(F.struct(key, "_row.*").alias("_w"))
    hours = F.sequence(hour_bucket(F.col(f"_w.{key}")), hour_bucket(F.col(f"_w.{key}") + age), F.expr("INTERVAL 1 HOUR"))
    served = rows.select("_w", F.explode(hours).alias("_hour")).groupBy("_hour").agg(F.sort_array(F.collect_list("_w")).alias("_served"))
    joined = trips.join(bounded_broadcast(served), hour_bucket(F.col(ts)) == F.col("_hour"), "left")
    usable = F.filter("_served", lambda w: (w[key] <= F.col(ts)) & (w[key] + age >= F.col(ts)))
    last = joined.withColumn("_served", F.try_element_at(usable, F.lit(-1)))
    return last.select(*trips.columns, *(F.col("_served")[c].alias(c) for c in (key, *columns)))


def flag_holiday(trips: DataFrame, calendar: DataFrame, date_col: str = "pickup_date",
                 out: str = "is_public_holiday") -> DataFrame:
    """Add int ``out``: 1 on a calendar date, 0 otherwise, NULL for a NULL date.

    ``calendar`` holds distinct non-null ``holiday_date`` values, so no trip is
    repeated; NULL calendar rows can never turn a 0 into NULL.
    """
    cal = bounded_broadcast(
        calendar.select(F.col("holiday_date")).where(F.col("holiday_date").isNotNull()).distinct()
    )
    joined = trips.join(cal, trips[date_col] == cal["holiday_date"], "left")
    flag = (
        F.when(F.col(date_col).isNull(), F.lit(None))
        .when(F.col("holiday_date").isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )
    return joined.withColumn(out, flag).drop("holiday_date")
