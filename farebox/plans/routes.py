"""Trips as links between zones: groups of zones that belong together, and how routes come and go.

Trips are summed per pair of zones first, with map-side combine: at most one row per pair, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import presets
from farebox.plans.curate import clean_trips
from farebox.session import job_dir

FROM, TO = "PULocationID", "DOLocationID"
# Size of a month's sketch: 2^15 hashes, at most 256 KB, a standard error of 0.6%.
SKETCH_SIZE = 15


def communities(links: dict[tuple[int, int], int]) -> dict[int, int]:
    """A group for each zone, named after its lowest one, from the trips between pairs of different zones.

    Two zones pull at each other by the trips between them beyond what their sizes alone let expect. One by one, each
    zone joins the group that pulls most, until a whole pass changes nothing. Every move raises the sum of pulls within
    groups, so the passes end.
    """
    zones = sorted({z for pair in links for z in pair})
    between = {z: dict.fromkeys(zones, 0) for z in zones}
    for (a, b), n in links.items():
        between[a][b] += n
        between[b][a] += n
    size = {z: sum(between[z].values()) for z in zones}
    total = sum(size.values())
    label = {z: z for z in zones}
    moved = True
    while moved:
        moved = False
        for z in zones:
            pull = {label[z]: 0}
            for other in zones:
                if other != z:
                    pull[label[other]] = pull.get(label[other], 0) + total * between[z][other] - size[z] * size[other]
            best = max(pull, key=lambda group: (pull[group], group == label[z], -group))
            moved |= best != label[z]
            label[z] = best
    lowest = {group: min(z for z in zones if label[z] == group) for group in set(label.values())}
    return {z: lowest[label[z]] for z in zones}


def zone_groups(trips: DataFrame) -> DataFrame:
    """``zone_id``, its ``community``, and the share of its trips to and from other zones that stay in there."""
    a, b = F.least(FROM, TO).alias("a"), F.greatest(FROM, TO).alias("b")
    pairs = trips.where((F.col(FROM) != F.col(TO)) & F.col(TO).between(presets.ZONE_MIN, presets.ZONE_MAX)).groupBy(a, b).count()
    links = {(r["a"], r["b"]): r["count"] for r in pairs.collect()}  # at most 34,453 pairs of 263 zones
    group = communities(links)
    inside, size = dict.fromkeys(group, 0), dict.fromkeys(group, 0)
    for (x, y), n in links.items():
        for z in (x, y):
            size[z] += n
            inside[z] += n * (group[x] == group[y])
    rows = [(z, group[z], inside[z] / size[z]) for z in group]
    return trips.sparkSession.createDataFrame(rows, "zone_id int, community int, inside_share double")


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which groups of zones trade trips mostly among themselves."""
    return zone_groups(clean_trips(spark, data_dir, keep=[TO]))


def summarise_routes(trips: DataFrame, output: str) -> None:
    """Store a sketch of each month's distinct routes below ``output``; only months with trips here are replaced."""
    route = F.col(FROM).cast("long") * (1 << 32) + F.col(TO)
    sketches = trips.where(F.col(TO).isNotNull()).groupBy("month").agg(F.theta_sketch_agg(route, SKETCH_SIZE).alias("routes"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(output)


def compare_months(summaries: DataFrame, first: int = presets.TRAIN_MONTHS[0]) -> DataFrame:
    """Distinct routes of each month, and how many of them are new, kept or lost since the month before.

    Works on the stored sketches alone. A month before without a sketch has no routes; the ``first`` month is compared with nothing.
    """
    order = Window.orderBy("month")  # a row per month
    before = F.when(F.lag("month").over(order) == F.col("month") - 1, F.lag("routes").over(order))
    both = summaries.select("month", "routes", before.alias("before"))
    count = lambda sketch: F.theta_sketch_estimate(sketch)
    with_before = lambda sketch, otherwise: F.when(F.col("month") != first, F.when(F.col("before").isNull(), otherwise).otherwise(count(sketch)))
    return both.select(
        F.col("month").cast("int").alias("month"), count("routes").alias("routes"),
        with_before(F.theta_difference("routes", "before"), count("routes")).alias("new_routes"),
        with_before(F.theta_intersection("routes", "before"), F.lit(0)).alias("kept_routes"),
        with_before(F.theta_difference("before", "routes"), F.lit(0)).alias("lost_routes"),
    )


def distinct_routes_by_month(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How many routes between zones are new, kept or lost from month to month, from small stored summaries."""
    path = output or job_dir(spark, "route-summaries")
    trips = clean_trips(spark, data_dir, keep=[TO])
    summarise_routes(trips, path)
    return compare_months(spark.read.parquet(path))
