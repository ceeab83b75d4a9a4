"""Map layers: zone shapes and names joined to the earnings and demand summaries.

The zone tables are small dimensions (one row per zone shape); the trip-derived
summaries they join are already reduced to one row per zone, so every join here
is between small inputs. Geometry stays in array columns and is processed by
native higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.geometry import reproject, ring_moments
from farebox.functions.labels import marker_label
from farebox.operators import aggregates as agg
from farebox.operators.joins import bounded_broadcast
from farebox.plans.analyse import zone_classes, zone_demand, zone_earnings
from farebox.session import run_dir, table_path
from farebox.sources.zones import read_zone_lookup, read_zone_shapes

ZONES, SHAPES = "taxi_zones", "zone_shapes"


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with declared types."""
    return read_zone_lookup(spark, table_path(data_dir, ZONES))


def scan_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shapes as multipolygons with part and vertex counts."""
    return read_zone_shapes(spark, table_path(data_dir, SHAPES))


def first_shape_per_zone(shapes: DataFrame) -> DataFrame:
    """One row per LocationID: the shape with the lowest OBJECTID (first in file order)."""
    best = shapes.groupBy("LocationID").agg(F.min_by(F.struct("OBJECTID", "geometry"), F.col("OBJECTID")).alias("s"))
    return best.select("LocationID", F.col("s.OBJECTID").alias("OBJECTID"), F.col("s.geometry").alias("geometry"))


def dedupe_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shape per zone id, the first in shape-file order."""
    return first_shape_per_zone(scan_zone_shapes(spark, data_dir))


def reproject_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shapes with every vertex as [lon, lat] degrees."""
    shapes = scan_zone_shapes(spark, data_dir)
    return shapes.select("OBJECTID", "LocationID", reproject(F.col("geometry")).alias("geometry"))


def centroids(shapes: DataFrame, key: str = "LocationID") -> DataFrame:
    """Area-weighted centroid per ``key`` of [lon, lat] multipolygons: (key, lat, lon, area_deg2).

    Rings are exploded into rows; an outer ring weighs +|area|, a hole -|area|,
    and one grouped sum combines them, which equals weighting each polygon by
    its area net of holes.
    """
    polys = shapes.select(key, F.posexplode("geometry").alias("p", "poly"))
    rings = polys.select(key, F.posexplode("poly").alias("r", "ring")).withColumn("m", ring_moments(F.col("ring")))
    w = F.when(F.col("r") == 0, F.abs(F.col("m.area"))).otherwise(-F.abs(F.col("m.area")))
    sums = rings.groupBy(key).agg(
        F.sum(w).alias("area"), F.sum(w * F.col("m.cx")).alias("sx"), F.sum(w * F.col("m.cy")).alias("sy")
    )
    return sums.select(
        key,
        F.try_divide(F.col("sy"), F.col("area")).alias("lat"),
        F.try_divide(F.col("sx"), F.col("area")).alias("lon"),
        F.col("area").alias("area_deg2"),
    )


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid (lat, lon) and planar area of each zone's first shape, in degrees."""
    first = dedupe_zone_shapes(spark, data_dir)
    return centroids(first.select("LocationID", reproject(F.col("geometry")).alias("geometry")))


def join_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape rows with the lookup's borough, zone name and service zone."""
    shapes = scan_zone_shapes(spark, data_dir).select("OBJECTID", "LocationID")
    return shapes.join(bounded_broadcast(scan_zone_lookup(spark, data_dir)), "LocationID", "inner").select(
        "OBJECTID", "LocationID", "Borough", "Zone", "service_zone"
    )


def join_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named shape rows with their zone's earnings statistics; zones without trips are absent."""
    named = join_zone_lookup(spark, data_dir)
    stats = zone_earnings(spark, data_dir)
    return named.join(stats, named["LocationID"] == stats["PULocationID"], "inner").select(
        "OBJECTID", "LocationID", "Zone", "avg_earnings_per_hour", "log_avg_earnings_per_hour", "trips"
    )


def zone_metric_layer(spark: SparkSession, data_dir: str, demand: DataFrame | None = None) -> DataFrame:
    """Every mapped zone with its trip count, NULL without trips."""
    zones = dedupe_zone_shapes(spark, data_dir).select("LocationID")
    demand = demand or zone_demand(spark, data_dir)
    return zones.join(demand, zones["LocationID"] == demand["PULocationID"], "left").select("LocationID", "trip_count")


def top_earning_zones(spark: SparkSession, data_dir: str, k: int = 3, stats: DataFrame | None = None) -> DataFrame:
    """The ``k`` mapped, named zones with the highest log mean earnings, with their centroids."""
    stats = stats or zone_earnings(spark, data_dir)
    names = scan_zone_lookup(spark, data_dir).select("LocationID", "Zone")
    cents = zone_centroids(spark, data_dir)
    zones = cents.join(names, "LocationID", "inner")
    ranked = stats.join(zones, stats["PULocationID"] == zones["LocationID"], "inner").select(
        "PULocationID", "Zone", F.col("log_avg_earnings_per_hour").alias("value"), "lat", "lon"
    )
    top = agg.top_k(ranked, "value", k, "PULocationID")
    return top.select("rank", "PULocationID", "Zone", "value", "lat", "lon")


def marker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin labels '{zone} -> {value}' of the top zones."""
    top = top_earning_zones(spark, data_dir)
    return top.select("rank", marker_label(F.col("Zone"), F.col("value")).alias("label"))


def zone_earnings_map(spark: SparkSession, data_dir: str, classes: DataFrame | None = None) -> DataFrame:
    """Every mapped zone with name, log mean earnings, colour class and centroid."""
    zones = dedupe_zone_shapes(spark, data_dir).select("LocationID")
    classes = classes or zone_classes(spark, data_dir)
    names = scan_zone_lookup(spark, data_dir).select("LocationID", "Zone")
    cents = zone_centroids(spark, data_dir).select("LocationID", "lat", "lon")
    out = (
        zones.join(classes, zones["LocationID"] == classes["PULocationID"], "left")
        .drop("PULocationID")
        .join(names, "LocationID", "left")
        .join(cents, "LocationID", "left")
    )
    return out.select("LocationID", "Zone", "value", "class_no", "lat", "lon")


def geojson_features(shapes: DataFrame) -> DataFrame:
    """(LocationID, feature): one GeoJSON Feature text per row of [lon, lat] multipolygons."""
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.col("LocationID")).alias("properties"),
            F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry"),
        )
    )
    return shapes.select("LocationID", feature.alias("feature"))


def write_geojson(features: DataFrame, path: str) -> None:
    """Write the feature texts as a text file, one feature per line."""
    features.select("feature").write.mode("overwrite").text(path)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """(LocationID, feature) from a one-feature-per-line text file."""
    text = spark.read.text(path)
    return text.select(
        F.get_json_object("value", "$.properties.LocationID").cast("int").alias("LocationID"),
        F.col("value").alias("feature"),
    )


def export_zone_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one reprojected GeoJSON feature per zone id and return the written lines."""
    first = dedupe_zone_shapes(spark, data_dir)
    feats = geojson_features(first.select("LocationID", reproject(F.col("geometry")).alias("geometry")))
    path = run_dir(spark, "zones-geojson")
    write_geojson(feats, path)
    return read_geojson(spark, path)
