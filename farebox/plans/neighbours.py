"""Which zones touch or lie close to each other, from their outlines.

Edges meet through a grid of square cells: each edge is listed in the cells it passes, and once more in those within
reach. Only edges that share a cell are measured, so no zone is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.geometry import edge_gap, edges
from farebox.plans.maps import scan_zone_shapes
from farebox.session import written_once

# Side of a grid cell in feet.
CELL = 2000.0


def cells(low: Column, high: Column, cell: float) -> Column:
    """The numbers of the cells that [low, high] passes."""
    return F.sequence(F.floor(low / cell), F.floor(high / cell))


def outline_edges(shapes: DataFrame) -> DataFrame:
    """One row per edge: its zone, its polygon ``part`` and the edge ``e``."""
    parts = shapes.select("LocationID", F.monotonically_increasing_id().alias("shape"), F.posexplode("geometry").alias("polygon", "rings"))
    rings = parts.select(F.col("LocationID").alias("zone"), F.struct("shape", "polygon").alias("part"), F.explode("rings").alias("ring"))
    return written_once(rings.select("zone", "part", F.explode(edges(F.col("ring"))).alias("e")))


def zones_around(outline: DataFrame, cell: float) -> DataFrame:
    """Pairs ``a``, ``b`` where a polygon of zone ``a`` begins inside a polygon of zone ``b``, holes excepted.

    A point is inside if a line from it to the right crosses the outline an odd number of times.
    """
    points = outline.groupBy("zone", "part").agg(F.min(F.struct("e.ax", "e.ay")).alias("p"))
    points = points.select(F.col("zone").alias("a"), F.col("part").alias("of"), "p", F.floor(F.col("p.ay") / cell).alias("row"))
    e = F.col("e")
    rows = outline.withColumn("row", F.explode(cells(F.least("e.ay", "e.by"), F.greatest("e.ay", "e.by"), cell)))
    x, y = F.col("p.ax"), F.col("p.ay")
    crosses = ((e["ay"] > y) != (e["by"] > y)) & (x < e["ax"] + (y - e["ay"]) * (e["bx"] - e["ax"]) / F.nullif(e["by"] - e["ay"], F.lit(0.0)))
    met = points.join(rows, "row").where((F.col("a") != F.col("zone")) & crosses)
    return met.groupBy("a", "of", "zone", "part").count().where("count % 2 = 1").select("a", F.col("zone").alias("b")).distinct()


def neighbours(shapes: DataFrame, reach: float, cell: float = CELL) -> DataFrame:
    """Pairs of zones at most ``reach`` apart, the lower id first, with the shortest distance between them.

    A zone is all its shapes together. Zones that touch, overlap or lie in one another are 0 apart; a zone in a hole of another
    is as far as the hole's edge. Shapes without an id take no part.
    """
    outline = outline_edges(shapes.where("LocationID IS NOT NULL"))
    span = lambda c, by: cells(F.least(f"e.a{c}", f"e.b{c}") - by, F.greatest(f"e.a{c}", f"e.b{c}") + by, cell)
    listed = lambda by: outline.withColumn("cx", F.explode(span("x", by))).withColumn("cy", F.explode(span("y", by)))
    near, own = listed(reach).select(F.col("zone").alias("zone_a"), F.col("e").alias("p"), "cx", "cy"), listed(0.0)
    pairs = near.join(own, ["cx", "cy"]).where(F.col("zone_a") < F.col("zone"))
    gaps = pairs.select("zone_a", F.col("zone").alias("zone_b"), edge_gap(F.col("p"), F.col("e")).alias("gap_ft"))
    inside = zones_around(outline, cell).select(F.least("a", "b").alias("zone_a"), F.greatest("a", "b").alias("zone_b"), F.lit(0.0).alias("gap_ft"))
    return gaps.unionByName(inside).groupBy("zone_a", "zone_b").agg(F.min("gap_ft").alias("gap_ft")).where(F.col("gap_ft") <= reach)


def zone_neighbours(spark: SparkSession, data_dir: str, reach: float = 1000.0) -> DataFrame:
    """Which zones share a border or lie within ``reach`` feet of each other."""
    return neighbours(scan_zone_shapes(spark, data_dir), reach)
