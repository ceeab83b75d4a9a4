"""Analysis: earnings and demand summaries over all curated trips.

Every summary runs on Spark over every curated row (no sampling); grouped
aggregates combine map-side, so skewed zones or services cost one partial row
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import presets
from farebox.functions.earnings import log1p
from farebox.functions.time import hour_bucket
from farebox.operators import aggregates as agg
from farebox.plans.curate import curated_trips, enriched_trips
from farebox.operators.joins import bounded_broadcast
from farebox.session import table_path
from farebox.sources.weather import DRY
from farebox.sources.zones import read_zone_lookup


def best_paying_zones(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` pickup zones with the highest mean earnings per hour over trimmed trips.

    Uses the approximate trims (1% rank error): one aggregate per trim step.
    """
    trips = curated_trips(spark, data_dir, exact=False)
    stats = agg.mean_by(trips, ["PULocationID"])
    top = agg.top_k(stats, "avg_earnings_per_hour", k, "PULocationID")
    return top.select("rank", "PULocationID", "avg_earnings_per_hour", "trips")


def zone_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean earnings per hour, its log and the trip count per pickup zone."""
    return agg.zone_earnings(curated_trips(spark, data_dir))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips per pickup zone."""
    return agg.zone_demand(curated_trips(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean earnings per hour by hour of day and weekday."""
    return agg.hourly_profile(curated_trips(spark, data_dir))


def hourly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile as one row per hour and one column per weekday."""
    return agg.hourly_pivot(hourly_profile(spark, data_dir))


def service_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of ln(1 + earnings per hour) for Uber and Lyft."""
    trips = agg.with_service(curated_trips(spark, data_dir)).select(
        "service", log1p(F.col("earnings_per_hour")).alias("x")
    )
    return agg.box_stats(trips, "service", "x")


def zone_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six equal-width colour classes of each zone's log mean earnings."""
    zones = zone_earnings(spark, data_dir).select(
        "PULocationID", F.col("log_avg_earnings_per_hour").alias("value")
    )
    return agg.equal_width_classes(zones, "value", presets.MAP_CLASSES)


def zone_month_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean earnings per hour per pickup zone and month."""
    return agg.mean_by(curated_trips(spark, data_dir), ["PULocationID", "month"]).select(
        "PULocationID", "month", "trips", "avg_earnings_per_hour"
    )


def service_hour_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean earnings per hour by service and hour of day."""
    trips = agg.with_service(curated_trips(spark, data_dir))
    return agg.mean_by(trips, ["service", "hour_of_day"]).select(
        "service", "hour_of_day", "trips", "avg_earnings_per_hour"
    )


def earnings_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean earnings per hour by whole miles travelled and service."""
    trips = agg.with_service(curated_trips(spark, data_dir)).withColumn("from_mile", F.floor("trip_miles").cast("int"))
    return agg.mean_by(trips, ["from_mile", "service"]).select("from_mile", "service", "trips", "avg_earnings_per_hour")


def earnings_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean earnings per hour by precipitation type and holiday flag."""
    trips = enriched_trips(spark, data_dir, exact=True)
    return agg.mean_by(trips, ["preciptype", "is_public_holiday"]).select(
        "preciptype", "is_public_holiday", "trips", "avg_earnings_per_hour"
    )


def weather_lift_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less an hour pays in rain or snow than in dry weather, by service zone, weekday and hour.

    One row per cell and wet precipitation type, next to the dry trips of the same cell. Trips are
    averaged first; only those averages (a few thousand rows) are set side by side.
    """
    cell = ["service_zone", "day_of_week", "hour_of_day"]
    lookup = read_zone_lookup(spark, table_path(data_dir, "taxi_zones")).select(F.col("LocationID").alias("PULocationID"), "service_zone")
    trips = enriched_trips(spark, data_dir).where(F.col("preciptype").isNotNull())
    means = agg.mean_by(trips.join(bounded_broadcast(lookup), "PULocationID", "left"), [*cell, "preciptype"])
    dry, same_cell = F.col("preciptype") == DRY, Window.partitionBy(*cell)
    beside = means.select(
        *cell, "preciptype", "trips", "avg_earnings_per_hour",
        F.coalesce(F.max(F.when(dry, F.col("trips"))).over(same_cell), F.lit(0)).alias("dry_trips"),
        F.max(F.when(dry, F.col("avg_earnings_per_hour"))).over(same_cell).alias("dry_avg_earnings_per_hour"),
    )
    return beside.where(~dry).withColumn("lift", F.col("avg_earnings_per_hour") - F.col("dry_avg_earnings_per_hour"))


MODEL_INPUTS = ["trip_miles_standardised", "feelslike_standardised", "precip_standardised", "preciptype",
                "is_public_holiday"]


def weather_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of curated trips: trips, trips with no weather hour, and trips the model frame drops.

    A trip is dropped from the model frame when any input that can be NULL is
    NULL (no weather hour, a NULL reading, or an undefined z-score); the share
    shows how much of each month the models never see.
    """
    trips = enriched_trips(spark, data_dir, exact=True)
    missing = F.lit(False)
    for c in MODEL_INPUTS:
        missing = missing | F.col(c).isNull()
    out = trips.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("preciptype").isNull()).alias("without_weather"),
        F.count_if(missing).alias("dropped"),
    )
    return out.withColumn("share_dropped", F.try_divide(F.col("dropped").cast("double"), F.col("trips").cast("double")))


def service_zone_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean earnings per hour by service zone (Airports, Core Zone, ...) and service.

    The zone lookup is a small dimension joined after a size check; a trip whose
    zone has no lookup row keeps a NULL service zone.
    """
    lookup = read_zone_lookup(spark, table_path(data_dir, "taxi_zones")).select("LocationID", "service_zone")
    trips = agg.with_service(curated_trips(spark, data_dir))
    side = bounded_broadcast(lookup)
    joined = trips.join(side, trips["PULocationID"] == side["LocationID"], "left")
    return agg.mean_by(joined, ["service_zone", "service"]).select(
        "service_zone", "service", "trips", "avg_earnings_per_hour"
    )


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips per pickup zone and pickup hour: the batch twin of the streaming demand map."""
    trips = curated_trips(spark, data_dir).withColumn("pickup_hour", hour_bucket(F.col("pickup_datetime")))
    return trips.groupBy("PULocationID", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def tip_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and service over the curated trips: trips, the share with a tip and the mean tip.

    Separates tipping from pay in the zone earnings picture. When most trips are
    untipped the tips trim keeps only untipped trips, and the shares show it.
    """
    trips = agg.with_service(curated_trips(spark, data_dir))
    return trips.groupBy("PULocationID", "service").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg((F.col("tips") > 0).cast("double")).alias("tipped_share"),
        F.avg("tips").alias("avg_tip"),
    )
