"""Planning a driver's day: how long the way between two zones takes at each hour, and what a shift brings.

Trips are first counted per route, hour and duration, with map-side combine. What follows works on these
counts, whose number is bounded by zones, hours and durations however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.filters import zone_rule
from farebox.operators.joins import bounded_broadcast
from farebox.plans.curate import clean_trips, curated_trips
from farebox.session import written_once

FROM, TO, HOUR = "PULocationID", "DOLocationID", "hour_of_day"
SLOTS_PER_HOUR = 4
SLOT = 3600 // SLOTS_PER_HOUR
# A request made longer before the pickup was a booking, for which no driver waits.
LONGEST_WAIT = 3600


def travel_times(trips: DataFrame, least: int = 20) -> DataFrame:
    """Typical (median) and slow (nine in ten are faster) travel time in seconds per route and hour of day.

    ``trips`` is the number in that hour. Hours with fewer than ``least`` take the times of the route's whole day;
    ``basis`` says which. Trips to unknown zones or outside the city belong to no route.
    """
    counts = written_once(trips.where(zone_rule(column=TO)).groupBy(FROM, TO, HOUR, "trip_time").agg(F.count("*").alias("n")))
    times = F.percentile("trip_time", F.array(F.lit(0.5), F.lit(0.9)), F.col("n"))
    hours = counts.groupBy(FROM, TO, HOUR).agg(F.sum("n").alias("trips"), times.alias("own"))
    both = hours.join(counts.groupBy(FROM, TO).agg(times.alias("day")), [FROM, TO])
    enough = F.col("trips") >= least
    chosen = F.when(enough, F.col("own")).otherwise(F.col("day"))
    return both.select(FROM, TO, HOUR, "trips", chosen[0].alias("typical_time"), chosen[1].alias("slow_time"),
                       F.when(enough, "hour").otherwise("day").alias("basis"))


def zone_pair_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a ride between two zones takes at each hour, usually and on a slow day."""
    return travel_times(clean_trips(spark, data_dir, keep=[TO]))


def slots_taken(seconds: Column) -> Column:
    """The nearest number of slots, at least one."""
    return F.greatest(F.lit(1), F.floor(seconds / SLOT + 0.5)).cast("int")


def shift_earnings(trips: DataFrame, hours: int = 8) -> DataFrame:
    """Expected pay of a shift of so many hours from each zone, for every hour of day at which it may start.

    A driver takes the trips of a zone and hour as often as they occur there, and goes on from where each ends. A trip
    takes the time from request to drop-off. From outside the city the driver comes back empty, which takes as long
    as the ride. Where no trip begins in an hour, a slot of a quarter of an hour passes. The last trip is paid in full.
    Every step looks at shifts one slot longer, by one join with what shorter ones bring.
    """
    known = F.coalesce(zone_rule(column=TO), F.lit(False))
    wait = F.unix_seconds(F.col("pickup_datetime").cast("timestamp")) - F.unix_seconds(F.col("request_datetime").cast("timestamp"))
    wait = F.when(wait.between(0, LONGEST_WAIT), wait).otherwise(0)
    taken = slots_taken(wait + F.when(known, F.col("trip_time")).otherwise(2 * F.col("trip_time")))
    moves = written_once(trips.groupBy(
        F.col(FROM).alias("zone"), HOUR, F.when(known, F.col(TO)).otherwise(F.col(FROM)).alias("to"), taken.alias("slots"),
    ).agg(F.count("*").alias("times"), F.sum(F.col("driver_pay") + F.col("tips")).alias("pay")))
    # what shifts from a zone bring that have one slot left, two slots, and so on, the longest first
    zones = moves.select("zone").union(moves.select("to")).distinct()
    ahead = zones.select("zone", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("start_hour"), F.array().cast("array<double>").alias("left"))
    total = hours * SLOTS_PER_HOUR
    for slots in range(1, total + 1):
        passed = (total - slots) // SLOTS_PER_HOUR
        now = moves.withColumn("start_hour", F.pmod(F.col(HOUR) - passed, F.lit(24)))
        later = bounded_broadcast(ahead.select(F.col("zone").alias("to"), "start_hour", "left"))
        next_pay = F.coalesce(F.get("left", F.col("slots") - 1), F.lit(0.0))
        gains = now.join(later, ["to", "start_hour"]).groupBy("zone", "start_hour").agg(
            (F.sum(F.col("pay") + F.col("times") * next_pay) / F.sum("times")).alias("gain"))
        longer = F.coalesce("gain", F.get("left", F.lit(0)), F.lit(0.0))
        ahead = written_once(ahead.join(gains, ["zone", "start_hour"], "left").select(
            "zone", "start_hour", F.concat(F.array(longer), "left").alias("left")))
    return ahead.select(F.col("zone").alias(FROM), "start_hour", F.col("left")[0].alias("expected_earnings"))


def driver_shift_value(spark: SparkSession, data_dir: str, hours: int = 8) -> DataFrame:
    """Where and when to start a shift: its expected pay by zone and hour of day, waits for riders included."""
    return shift_earnings(curated_trips(spark, data_dir, keep=[TO, "request_datetime"]), hours)
