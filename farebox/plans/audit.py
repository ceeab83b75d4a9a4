"""Checks of a new delivery of the study's tables before anything is computed from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import presets
from farebox.functions.geometry import ring_moments
from farebox.operators.joins import bounded_broadcast
from farebox.plans.curate import raw_holidays, raw_trips, weather_hour_check
from farebox.plans.maps import scan_zone_lookup
from farebox.session import job_dir, table_path, written_once

TRIP_CHECKS = ("repeated_row", "unknown_zone", "end_before_start", "duration")


def row_key(df: DataFrame) -> Column:
    """128 bits that stand for a row's values in all columns, nulls included."""
    values = [v for c in df.columns for v in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def failing_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The rows of ``trips`` that fail a check, with the names of all that they fail in ``failed``.

    Repeats are found by counting hashes; only rows whose hash is repeated are then numbered, so that the first copy passes.
    """
    keyed = trips.withColumn("_key", row_key(trips))
    repeated = written_once(keyed.groupBy("_key").count().where("count > 1").select("_key"))
    copies = keyed.join(bounded_broadcast(repeated), "_key", "left_semi")
    copies = copies.withColumn("_again", F.row_number().over(Window.partitionBy("_key").orderBy("_key")) > 1)
    single = keyed.join(bounded_broadcast(repeated), "_key", "left_anti").withColumn("_again", F.lit(False))
    known = bounded_broadcast(zones.select(F.col("LocationID").cast("long").alias("_zone")).distinct())
    rows = copies.unionByName(single)
    for side in ("PULocationID", "DOLocationID"):
        at = known.withColumnRenamed("_zone", f"_{side}")
        rows = rows.join(at, F.col(side) == F.col(f"_{side}"), "left")
    unlisted = lambda side: F.col(side).isNotNull() & F.col(f"_{side}").isNull()
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    lasted = 86400 * F.datediff(end, start) + sum(
        sign * (3600 * F.hour(t) + 60 * F.minute(t) + F.date_part(F.lit("SECOND"), t).cast("double")) for sign, t in ((1, end), (-1, start)))
    fails = (F.col("_again"), unlisted("PULocationID") | unlisted("DOLocationID"), end < start, F.abs(F.col("trip_time") - lasted) > 1)
    failed = F.array_compact(F.array(*(F.when(f, name) for name, f in zip(TRIP_CHECKS, fails, strict=True))))
    return rows.select(*trips.columns, failed.alias("failed")).where(F.size("failed") > 0)


def audit_inputs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How many rows, hours or ids of the five tables fail each check, also where none does.

    The failing trips replace the table at ``output``, with the names of the checks they fail.
    """
    path = output or job_dir(spark, "failing-trips")
    zones = scan_zone_lookup(spark, data_dir)
    failing_trips(raw_trips(spark, data_dir), zones).write.mode("overwrite").parquet(path)
    failed = spark.read.parquet(path).select(F.explode("failed").alias("check_name"))

    hours = weather_hour_check(spark, data_dir).select(F.concat("issue", F.lit("_hour")).alias("check_name"))
    dates = raw_holidays(spark, data_dir).groupBy("Date").count()
    shapes = spark.read.parquet(table_path(data_dir, "zone_shapes"))
    areas = F.transform("geometry", lambda rings: F.aggregate(
        F.transform(rings, lambda ring, i: F.when(i == 0, 1).otherwise(-1) * F.abs(ring_moments(ring)["area"])), F.lit(0.0), lambda a, b: a + b))
    area = F.aggregate(areas, F.lit(0.0), lambda a, b: a + b)
    mapped = zones.where(F.col("LocationID").between(presets.ZONE_MIN, presets.ZONE_MAX)).select("LocationID").distinct()

    def counted(table: str, rows: DataFrame, *names: str) -> DataFrame:
        """The number of rows per check, 0 for those of ``names`` without any."""
        found = rows.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
        every = spark.createDataFrame([(table, name) for name in names], "table_name string, check_name string")
        return every.join(found, "check_name", "left").select("table_name", "check_name", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))

    named = lambda rows, name: rows.select(F.lit(name).alias("check_name"))
    again = dates.where("Date IS NOT NULL AND count > 1").select(F.explode(F.sequence(F.lit(2), F.col("count"))))
    missing = raw_holidays(spark, data_dir).where("Date IS NULL")
    parts = [
        counted("hvfhv_trips", failed, *TRIP_CHECKS),
        counted("weather_hourly", hours, "missing_hour", "repeated_hour"),
        counted("holidays", named(missing, "no_date").unionAll(named(again, "repeated_date")), "no_date", "repeated_date"),
        counted("taxi_zones", named(mapped.join(shapes.select("LocationID"), "LocationID", "left_anti"), "no_shape"), "no_shape"),
        counted("zone_shapes", named(shapes.where(F.abs(F.col("Shape_Area") - area) > 0.001 * area), "area"), "area"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
