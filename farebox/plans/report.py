"""The analysis job: every summary and map layer of the study from one set of trimmed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import presets
from farebox.functions.earnings import log1p
from farebox.operators import aggregates as agg
from farebox.plans import maps
from farebox.plans.curate import curated_trips
from farebox.session import job_dir, spread, written_once


def write_summaries(spark: SparkSession, data_dir: str, trips: DataFrame, base: str) -> list[str]:
    """Write every summary and map layer of ``trips`` below ``base``, replacing earlier ones; returns their names."""
    zones = written_once(agg.zone_earnings(trips))
    profile = agg.hourly_profile(trips)
    services = agg.with_service(trips).select("service", log1p(F.col("earnings_per_hour")).alias("x"))
    demand = agg.zone_demand(trips)
    classes = agg.equal_width_classes(
        zones.select("PULocationID", F.col("log_avg_earnings_per_hour").alias("value")), "value", presets.MAP_CLASSES
    )
    summaries = {
        "zone_earnings": zones,
        "zone_demand": demand,
        "hourly_profile": profile,
        "hourly_pivot": agg.hourly_pivot(profile),
        "service_boxplot": agg.box_stats(services, "service", "x"),
        "zone_classes": classes,
        "zone_earnings_map": maps.zone_earnings_map(spark, data_dir, classes),
        "zone_demand_map": maps.zone_metric_layer(spark, data_dir, demand),
        "top_earning_zones": maps.top_earning_zones(spark, data_dir, stats=zones),
    }
    for name, df in summaries.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    return list(summaries)


def earnings_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The analysis job: writes the zone, demand, hourly, service and map summaries as Parquet below ``output``.

    The trimmed trips are computed once and kept (memory, spilling to disk) while
    the summaries read them. Returns one row per written summary with its row
    count read back from storage.
    """
    base = output or job_dir(spark, "earnings-report")
    trips = spread(curated_trips(spark, data_dir)).persist()
    try:
        summaries = write_summaries(spark, data_dir, trips, base)
    finally:
        trips.unpersist()
    out = None
    for name in summaries:
        part = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("summary"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
