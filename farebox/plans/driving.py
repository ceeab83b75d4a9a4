"""Where a driver should work, once the drop-off zone counts: empty drives back and chains of trips.

Trips are first summed per pair of pickup and drop-off zone, with map-side combine. What follows
works on these sums, at most one row per pair of zones however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.earnings import SECONDS_PER_HOUR
from farebox.operators.joins import bounded_broadcast
from farebox.plans.curate import curated_trips
from farebox.session import written_once

FROM, TO = "PULocationID", "DOLocationID"


def net_earnings(trips: DataFrame) -> DataFrame:
    """Mean hourly earnings per pickup zone, as paid and after the empty drive back, with the rank of each.

    The way back from a drop-off zone takes as long as the mean trip in that direction, or as long as the
    trip itself if none was made or the drop-off zone is unknown. Trips within a zone need no way back.
    """
    means = trips.groupBy(F.col(FROM).alias("back_from"), F.col(TO).alias("back_to")).agg(F.avg("trip_time").alias("back"))
    way_back = bounded_broadcast(written_once(means.where("back_from != back_to")))
    both_ways = trips.join(way_back, (F.col(TO) == F.col("back_from")) & (F.col(FROM) == F.col("back_to")), "left")
    back = F.when(F.col(TO) == F.col(FROM), 0.0).otherwise(F.coalesce("back", "trip_time"))
    net = (F.col("driver_pay") + F.col("tips")) / ((F.col("trip_time") + back) / SECONDS_PER_HOUR)
    zones = both_ways.groupBy(FROM).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("earnings_per_hour").alias("avg_earnings_per_hour"), F.avg(net).alias("avg_net_earnings_per_hour")
    )
    rank = lambda by: F.row_number().over(Window.orderBy(F.desc(by), FROM))  # over one row per zone
    return zones.withColumns({"gross_rank": rank("avg_earnings_per_hour"), "net_rank": rank("avg_net_earnings_per_hour")})


def chain_earnings(trips: DataFrame, n: int = 10) -> DataFrame:
    """Expected pay and driving hours of ``n`` trips in a row from each pickup zone, each from where the last one ended.

    A chain ends early in a zone that is unknown or where no trip begins. Every step is one join of the
    zone pairs with what the step before expects from each zone.
    """
    pay, hours = F.col("driver_pay") + F.col("tips"), F.col("trip_time") / SECONDS_PER_HOUR
    pairs = written_once(trips.groupBy(FROM, TO).agg(F.count(F.lit(1)).alias("times"), F.sum(pay).alias("pay"), F.sum(hours).alias("hours")))
    ahead = pairs.select(F.col(FROM).alias("zone")).distinct().select("zone", F.lit(0.0).alias("next_pay"), F.lit(0.0).alias("next_hours"))
    for _ in range(n):
        onward = pairs.join(bounded_broadcast(ahead), F.col(TO) == F.col("zone"), "left")
        with_next = lambda c: F.sum(F.col(c) + F.col("times") * F.coalesce(f"next_{c}", F.lit(0.0))) / F.sum("times")
        ahead = written_once(onward.groupBy(F.col(FROM).alias("zone")).agg(
            with_next("pay").alias("next_pay"), with_next("hours").alias("next_hours"), F.sum("times").alias("trips")))
    return ahead.select(
        F.col("zone").alias(FROM), "trips", F.col("next_pay").alias("expected_earnings"), F.col("next_hours").alias("expected_hours"),
        (F.col("next_pay") / F.col("next_hours")).alias("earnings_per_hour"),
    )


def best_moves(trips: DataFrame, n: int = 10) -> DataFrame:
    """For a driver in each zone, where to take the next of ``n`` trips: there, or after an empty drive to ``best_zone``.

    A trip gains its pay less what the mean hour pays for the time it takes; an empty drive takes as long as the mean
    trip that way and costs as much per hour. The choice is open again after every trip. ``expected_gain`` is the gain
    of the best choice, ``stay_gain`` that of staying for the first trip. Every step joins sums per pair of zones.
    """
    pay, hours = F.col("driver_pay") + F.col("tips"), F.col("trip_time") / SECONDS_PER_HOUR
    pairs = written_once(trips.groupBy(FROM, TO).agg(F.count(F.lit(1)).alias("times"), F.sum(pay).alias("pay"), F.sum(hours).alias("hours")))
    mean_pay = F.lit(pairs.agg(F.sum("pay") / F.sum("hours")).first()[0])
    starts = pairs.select(F.col(FROM).alias("zone")).distinct()
    drives = pairs.where(F.col(FROM) != F.col(TO)).select(FROM, F.col(TO).alias("first"), (mean_pay * F.col("hours") / F.col("times")).alias("drive"))
    drives = written_once(drives.unionByName(starts.select(F.col("zone").alias(FROM), F.col("zone").alias("first"), F.lit(0.0).alias("drive"))))
    ahead = starts.select("zone", F.lit(0.0).alias("gain"))
    for _ in range(n):
        onward = pairs.join(bounded_broadcast(ahead), F.col(TO) == F.col("zone"), "left")
        gain = F.col("pay") - mean_pay * F.col("hours") + F.col("times") * F.coalesce("gain", F.lit(0.0))
        stays = written_once(onward.groupBy(F.col(FROM).alias("first")).agg((F.sum(gain) / F.sum("times")).alias("stay")))
        reached = drives.join(bounded_broadcast(stays), "first").withColumn("gain", F.col("stay") - F.col("drive"))
        best = F.max(F.struct("gain", (F.col("first") == F.col(FROM)).alias("stays"), (-F.col("first")).alias("low")))
        ahead = written_once(reached.groupBy(F.col(FROM).alias("zone")).agg(
            best.alias("best"), F.max(F.when(F.col("first") == F.col(FROM), F.col("stay"))).alias("stay_gain")
        ).select("zone", "best.gain", (-F.col("best.low")).alias("best_zone"), "stay_gain"))
    return ahead.select(F.col("zone").alias(FROM), "best_zone", F.col("gain").alias("expected_gain"), "stay_gain")


def reposition_policy(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Whether a driver should take the next trip where the last one ended, or drive empty to another zone first."""
    return best_moves(curated_trips(spark, data_dir, keep=[TO]), n)


def net_zone_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pickup zones still pay best once each trip is charged with the empty drive back."""
    return net_earnings(curated_trips(spark, data_dir, keep=[TO]))


def trip_chain_earnings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """What a driver can expect from the next ``n`` trips when starting in each zone."""
    return chain_earnings(curated_trips(spark, data_dir, keep=[TO]), n)
