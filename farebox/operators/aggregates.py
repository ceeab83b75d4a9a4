"""Earnings and demand summaries over all curated trips (no sampling).

Every summary is a grouped aggregate with partial (map-side) aggregation, so
only one row per group and partition crosses the shuffle, however skewed the
groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.earnings import log1p
from farebox.functions.labels import service_name
from farebox.operators.joins import bounded_broadcast
from farebox.session import written_once


def mean_by(df: DataFrame, keys: Sequence[str], value: str = "earnings_per_hour",
            mean_name: str = "avg_earnings_per_hour", count_name: str = "trips") -> DataFrame:
    """Row count and unweighted mean of ``value`` per group; NULL values are ignored by the mean."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))


def zone_earnings(df: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Mean earnings per hour per zone, its ln(1 + mean), and the trip count."""
    return mean_by(df, [zone]).select(
        zone,
        "avg_earnings_per_hour",
        log1p(F.col("avg_earnings_per_hour")).alias("log_avg_earnings_per_hour"),
        "trips",
    )


def zone_demand(df: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Trips picked up per zone."""
    return df.groupBy(zone).agg(F.count(F.lit(1)).alias("trip_count"))


def hourly_profile(df: DataFrame) -> DataFrame:
    """Mean earnings per hour by hour of day and day of week."""
    return mean_by(df, ["hour_of_day", "day_of_week"]).select(
        "hour_of_day", "day_of_week", "avg_earnings_per_hour", "trips"
    )


def hourly_pivot(profile: DataFrame) -> DataFrame:
    """One row per hour, columns day_1 (Sunday) .. day_7 with the mean; NULL for an empty pair."""
    days = list(range(1, 8))
    wide = profile.groupBy("hour_of_day").pivot("day_of_week", days).agg(F.first("avg_earnings_per_hour"))
    return wide.select("hour_of_day", *[F.col(str(d)).alias(f"day_{d}") for d in days])


def with_service(df: DataFrame, code: str = "hvfhs_license_num") -> DataFrame:
    """Add ``service`` (Uber, Lyft) and drop rows of other licence codes."""
    return df.withColumn("service", service_name(F.col(code))).where(F.col("service").isNotNull())


def box_stats(df: DataFrame, group: str, value: str, slices: int = 4096) -> DataFrame:
    """Box-plot statistics of ``value`` for every ``group`` that holds one, however many there are.

    Quartiles and median interpolate linearly between order statistics
    (position p * (n - 1)). Whiskers are the most extreme values within 1.5 * IQR of the box
    and ``outliers`` counts the values beyond. Equal values are counted before any
    shuffle; a group's values are then ranked slice by slice of the value range, so even a
    group of most rows is spread over many tasks.
    """
    x, g = F.col(value).cast("double"), F.col(group)
    rows = df.where(g.isNotNull() & x.isNotNull() & ~F.isnan(x)).select(group, x.alias("x"))
    lo, hi = rows.agg(F.min("x"), F.max("x")).first()
    width = (hi - lo) / slices if lo is not None and 0 < hi - lo < float("inf") else 1.0
    part = F.floor((F.col("x") - F.lit(lo or 0.0)) / width).alias("part")
    counts = written_once(rows.groupBy(group, part, "x").agg(F.count(F.lit(1)).alias("n")))

    parts = counts.groupBy(group, "part").agg(F.sum("n").alias("held"))
    whole = Window.partitionBy(group)
    parts = parts.select("*", F.sum("held").over(whole).alias("n_all"), F.sum("held").over(whole.orderBy("part")).alias("upto"))
    at = {name: p * (F.col("n_all") - 1) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    ranks = F.array(*(F.struct(F.lit(f"{k}_{end}").alias("k"), (f(h) + 1).alias("rank"))
                      for k, h in at.items() for end, f in (("low", F.floor), ("high", F.ceil))))
    wanted = parts.select(group, "part", "n_all", "held", "upto", F.explode(ranks).alias("r")).select("*", "r.*").where(
        (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("held")))
    inside = F.sum("n").over(Window.partitionBy(group, "part", "k").orderBy("x"))
    ranked = counts.join(wanted, [group, "part"]).withColumn("place", F.col("upto") - F.col("held") + inside)
    found = ranked.where(F.col("place") >= F.col("rank")).groupBy(group, "n_all").agg(
        *(F.min(F.when(F.col("k") == f"{k}_{end}", F.col("x"))).alias(f"{k}_{end}") for k in at for end in ("low", "high")))
    box = found.select(group, F.col("n_all").alias("n"), *(
        (F.col(f"{k}_low") + (h - F.floor(h)) * (F.col(f"{k}_high") - F.col(f"{k}_low"))).alias(k) for k, h in at.items()))
    box = written_once(box.withColumn("iqr", F.col("q3") - F.col("q1")))

    v = F.col("x")
    within = v.between(F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr"))
    stats = ["q1", "median", "q3", "iqr"]
    return counts.withColumnRenamed("n", "times").join(bounded_broadcast(box), group).groupBy(group, "n", *stats).agg(
        F.min(F.when(within, v)).alias("whisker_low"),
        F.max(F.when(within, v)).alias("whisker_high"),
        F.sum(F.when(within, 0).otherwise(F.col("times"))).alias("outliers"),
    )


def equal_width_classes(df: DataFrame, value: str, classes: int = 6, out: str = "class_no") -> DataFrame:
    """Class 1..``classes`` of equal width between the min and max of ``value``.

    The maximum falls in the last class; when min = max every row is class 1;
    a NULL value has a NULL class. ``df`` is computed once, so the range and the classes
    come from the same values.
    """
    df = written_once(df)
    rng = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    v = F.col(value)
    if rng["lo"] is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    lo, hi = float(rng["lo"]), float(rng["hi"])
    if hi == lo:
        cls = F.when(v.isNotNull(), F.lit(1))
    else:
        width = (hi - lo) / classes
        cls = F.when(v.isNotNull(), F.least(F.lit(classes), (F.floor((v - F.lit(lo)) / F.lit(width)) + 1).cast("int")))
    return df.withColumn(out, cls.cast("int"))


def top_k(df: DataFrame, value: str, k: int, tie: str, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``value``, ties by lower ``tie``, numbered 1..k."""
    order = [F.desc_nulls_last(value), F.asc(tie)]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
