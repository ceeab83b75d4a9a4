"""Demand over time: a forecast for every zone and hour, lasting shifts, and how many trips are under way at once.

Trips are first counted per zone and hour, day or moment, with map-side combine. A zone's series is then as long as the
study window, however many trips it has, and fits one task.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import presets
from farebox.functions.time import hour_bucket
from farebox.operators.series import level_periods, seasonal_forecast, weekly_noise, without_weekdays
from farebox.plans.curate import clean_trips
from farebox.session import written_once

log = logging.getLogger(__name__)

ZONE = "PULocationID"
START, TEST, END = (dt.datetime.fromisoformat(t) for t in (presets.WINDOW_START, presets.TEST_START, presets.WINDOW_END))
DAYS, TRAIN_DAYS = (END - START).days, (TEST - START).days
PICKUP = "pickup_datetime"


def day_number() -> Column:
    """Days from the start of the study window to the pickup."""
    return F.datediff(PICKUP, F.lit(START.date()))


def hourly_forecast(trips: DataFrame, train_hours: int = 24 * TRAIN_DAYS, hours: int = 24 * DAYS) -> DataFrame:
    """Expected trips per zone and hour after ``train_hours``, beside the same hour of the last known week and the true count.

    ``pickup_hour`` counts from the start of the window. Only earlier hours feed the forecast.
    """
    counts = trips.groupBy(ZONE, (24 * day_number() + F.hour(PICKUP)).alias("hour")).count()

    def forecast(zone: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(hours, dtype=np.int64)
        x[zone["hour"]] = zone["count"]
        known, ahead = x[:train_hours], np.arange(hours - train_hours)
        return pd.DataFrame({ZONE: zone[ZONE].iloc[0], "hour": train_hours + ahead, "forecast": seasonal_forecast(known, len(ahead)),
                             "last_week": known[-168:][ahead % 168], "trips": x[train_hours:]})

    return counts.groupBy(ZONE).applyInPandas(forecast, f"{ZONE} int, hour int, forecast double, last_week long, trips long")


def zone_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips each zone will see in every hour of November, judging by May to October.

    Logs the root mean squared error of the forecast and of simply repeating the last week.
    """
    found = written_once(hourly_forecast(clean_trips(spark, data_dir)))
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("trips")) ** 2)).alias(c)
    log.info("root mean squared error in November: %s", found.agg(error("forecast"), error("last_week")).first().asDict())
    hour = F.expr(f"timestampadd(HOUR, hour, TIMESTAMP_NTZ '{presets.WINDOW_START}')")
    return found.select(ZONE, hour.alias("pickup_hour"), "forecast", "last_week", "trips")


def demand_periods(trips: DataFrame, days: int = DAYS, shortest: int = 14) -> DataFrame:
    """Periods of steady daily demand per zone: ``start`` and ``end`` (its last day) as days of the window, and ``avg_trips``."""
    counts = trips.groupBy(ZONE, day_number().alias("day")).count()

    def cut(zone: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(days)
        x[zone["day"]] = zone["count"]
        begins = level_periods(without_weekdays(x), 3 * math.log(days) * weekly_noise(x), shortest)
        ends = [*begins[1:], days]
        return pd.DataFrame({ZONE: zone[ZONE].iloc[0], "start": begins, "end": np.array(ends) - 1,
                             "avg_trips": [x[a:b].mean() for a, b in zip(begins, ends, strict=True)]})

    return counts.groupBy(ZONE).applyInPandas(cut, f"{ZONE} int, start int, end int, avg_trips double")


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each zone's daily demand shifted for good, weekdays aside."""
    day = lambda c: F.date_add(F.lit(START.date()), F.col(c))
    return demand_periods(clean_trips(spark, data_dir)).select(ZONE, day("start").alias("start_date"), day("end").alias("end_date"), "avg_trips")


def under_way(trips: DataFrame, begin: str, end: str) -> DataFrame:
    """Trips under way at once per zone and clock hour: the peak, its first moment, and the mean.

    A trip counts from ``begin`` up to, but not including, ``end``; trips without an end behind their beginning are left out.
    Beginnings and ends are summed per moment. Within an hour their running sum shows the peak; trips still open at
    its end carry over to the next hours, also through hours in which nothing begins or ends.
    """
    a, b = F.col(begin), F.col(end)
    moment = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    # an hour's own start is a moment too: what stands then is what earlier hours left open
    moments = F.array(moment(a, 1), moment(b, -1), moment(hour_bucket(a), 0), moment(hour_bucket(b), 0))
    changes = trips.where(b > a).select(ZONE, F.inline(moments)).groupBy(ZONE, "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("busy_hour", hour_bucket(F.col("at")))
    running = F.sum("change").over(Window.partitionBy(ZONE, "busy_hour").orderBy("at"))
    left = 3600 - 60 * F.minute("at") - F.expr("extract(SECOND FROM at)").cast("double")
    hours = changes.withColumn("open", running).groupBy(ZONE, "busy_hour").agg(
        F.sum("change").alias("change"), F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("top"), F.sum(F.col("change") * left).alias("seconds"))
    by_hour = Window.partitionBy(ZONE).orderBy("busy_hour")  # a row per hour
    after = F.sum("change").over(by_hour)
    hours = hours.withColumns({"before": after - F.col("change"), "after": after, "next": F.lead("busy_hour").over(by_hour)})
    own = F.struct("busy_hour", (F.col("before") - F.col("top.fewer")).alias("peak_trips"), F.col("top.at").alias("peak_time"),
                   (F.col("before") + F.col("seconds") / 3600).alias("avg_trips"))
    hour = F.expr("INTERVAL 1 HOUR")
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("busy_hour") + hour), F.sequence(F.col("busy_hour") + hour, F.col("next") - hour, hour))
    carried = F.transform(quiet, lambda h: F.struct(h.alias("busy_hour"), F.col("after").alias("peak_trips"), h.alias("peak_time"),
                                                    F.col("after").cast("double").alias("avg_trips")))
    return hours.select(ZONE, F.inline(F.concat(F.array(own), F.coalesce(carried, F.array())))).where("peak_trips > 0")


def concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips are under way at once, at most and on average, per pickup zone and hour."""
    return under_way(clean_trips(spark, data_dir, keep=["DropOff_datetime"]), "pickup_datetime", "DropOff_datetime")
