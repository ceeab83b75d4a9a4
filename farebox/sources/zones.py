"""Zone lookup and zone boundary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import MULTIPOLYGON, ZONE_LOOKUP
from farebox.sources.trips import conform


def read_zone_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """LocationID (int), Borough, Zone and service_zone, values exactly as stored."""
    if fmt == "csv":
        return spark.read.option("header", True).schema(ZONE_LOOKUP).csv(path)
    return conform(spark.read.parquet(path), ZONE_LOOKUP)


def as_multipolygon(geometry: F.Column, dtype: T.DataType) -> F.Column:
    """A polygon (rings of points) wrapped as a one-part multipolygon; a multipolygon unchanged."""
    depth = 0
    while isinstance(dtype, T.ArrayType):
        depth += 1
        dtype = dtype.elementType
    if depth == 3:
        return F.array(geometry)
    if depth == 4:
        return geometry
    raise ValueError(f"geometry must be a polygon or multipolygon array, got depth {depth}")


def with_shape_counts(df: DataFrame) -> DataFrame:
    """Add ``parts`` (polygons) and ``vertices`` (points over all rings, closing points included)."""
    return df.withColumn("parts", F.size("geometry")).withColumn(
        "vertices",
        F.aggregate(
            F.flatten(F.transform("geometry", lambda poly: F.transform(poly, lambda ring: F.size(ring)))),
            F.lit(0),
            lambda acc, n: acc + n,
        ),
    )


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Zone shapes from Parquet as (OBJECTID, LocationID, geometry multipolygon, parts, vertices)."""
    raw = spark.read.parquet(path)
    geom = as_multipolygon(F.col("geometry"), raw.schema["geometry"].dataType).cast(MULTIPOLYGON)
    return with_shape_counts(
        raw.select(
            F.col("OBJECTID").cast("int").alias("OBJECTID"),
            F.col("LocationID").cast("int").alias("LocationID"),
            geom.alias("geometry"),
        )
    )


def read_zone_shapes_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Zone shapes from GeoJSON text, one Feature per line, in the same layout as :func:`read_zone_shapes`.

    Polygon features are wrapped as one-part multipolygons; ``OBJECTID`` and
    ``LocationID`` come from the feature's properties (NULL when absent).
    """
    v = F.col("value")
    kind = F.get_json_object(v, "$.geometry.type")
    coords = F.get_json_object(v, "$.geometry.coordinates")
    polygon = F.from_json(coords, MULTIPOLYGON.elementType)
    multi = F.from_json(coords, MULTIPOLYGON)
    geom = F.when(kind == "Polygon", F.array(polygon)).when(kind == "MultiPolygon", multi)
    return with_shape_counts(
        spark.read.text(path).select(
            F.get_json_object(v, "$.properties.OBJECTID").cast("int").alias("OBJECTID"),
            F.get_json_object(v, "$.properties.LocationID").cast("int").alias("LocationID"),
            geom.alias("geometry"),
        )
    )
