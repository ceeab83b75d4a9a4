"""Comparing like with like: what a service or the weather itself does to hourly pay.

Trips are summed per group of like trips first, with map-side combine; comparisons work on these sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import aggregates as agg
from farebox.operators.enrich import flag_holiday
from farebox.operators.joins import bounded_broadcast
from farebox.functions.time import hour_bucket
from farebox.plans.curate import curated_trips, holiday_calendar, weather_rows
from farebox.session import table_path
from farebox.sources.zones import read_zone_lookup

PAY = "earnings_per_hour"


def pay_gap(trips: DataFrame, first: str = "Uber", second: str = "Lyft") -> DataFrame:
    """Per month the gap in mean hourly pay between two services, split into what like trips pay and which trips each gets.

    Trips are alike if they share pickup zone, hour and whole miles. What neither part explains comes from trips that
    only one of the services has in that month.
    """
    cells = trips.withColumn("from_mile", F.floor("trip_miles")).groupBy("month", "PULocationID", "hour_of_day", "from_mile").agg(
        *(F.count_if(F.col("service") == s).alias(f"n{i}") for i, s in enumerate((first, second))),
        *(F.sum(F.when(F.col("service") == s, F.col(PAY))).alias(f"pay{i}") for i, s in enumerate((first, second))))
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    month = Window.partitionBy("month")
    share = lambda i: F.col(f"n{i}") / F.sum(F.when(both, F.col(f"n{i}"))).over(month)
    mean = lambda i: F.col(f"pay{i}") / F.nullif(F.col(f"n{i}"), F.lit(0))
    parts = cells.withColumns({
        "pay_part": F.when(both, (share(0) + share(1)) / 2 * (mean(0) - mean(1))),
        "mix_part": F.when(both, (mean(0) + mean(1)) / 2 * (share(0) - share(1)))})
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    sums = parts.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("n0", "n1", "pay0", "pay1")), zero("pay_part"), zero("mix_part"))
    means = sums.where(both).select("month", mean(0).alias("avg0"), mean(1).alias("avg1"), "pay_part", "mix_part")
    gap = F.col("avg0") - F.col("avg1")
    return means.select("month", F.col("avg0").alias(f"{first.lower()}_avg"), F.col("avg1").alias(f"{second.lower()}_avg"), gap.alias("gap"),
                        "pay_part", "mix_part", (gap - F.col("pay_part") - F.col("mix_part")).alias("unmatched_part"))


def service_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the gap in hourly pay between Uber and Lyft comes from the trips each gets, and how much from pay for like trips."""
    return pay_gap(agg.with_service(curated_trips(spark, data_dir)))


def matched_effect(trips: DataFrame, group: str, like: list[str], date: str, days: int = 28) -> DataFrame:
    """What rain or snow adds to hourly pay per ``group``: each wet trip beside the dry ones like it, at most ``days`` apart.

    ``wet`` says which trips are wet. Trips are summed per day and kind; a sliding window then adds up the dry days around each wet
    one. Wet trips without a match count in ``wet_trips`` only.
    """
    wet = F.col("wet")
    daily = trips.groupBy(group, *like, F.datediff(date, F.lit("1970-01-01").cast("date")).alias("day")).agg(
        F.count_if(wet).alias("wet_n"), F.sum(F.when(wet, F.col(PAY))).alias("wet_pay"),
        F.count_if(~wet).alias("dry_n"), F.sum(F.when(~wet, F.col(PAY))).alias("dry_pay"))
    around = Window.partitionBy(group, *like).orderBy("day").rangeBetween(-days, days)
    beside = daily.withColumns({"near_n": F.sum("dry_n").over(around), "near_pay": F.sum("dry_pay").over(around)}).where("wet_n > 0")
    matched = F.col("near_n") > 0
    n = F.sum(F.when(matched, F.col("wet_n")))
    wet_avg = F.sum(F.when(matched, F.col("wet_pay"))) / n
    dry_avg = F.sum(F.when(matched, F.col("wet_n") * F.col("near_pay") / F.nullif("near_n", F.lit(0)))) / n
    return beside.groupBy(group).agg(
        F.sum("wet_n").alias("wet_trips"), F.coalesce(n, F.lit(0)).alias("matched_trips"), wet_avg.alias("wet_avg"), dry_avg.alias("dry_avg"),
        (wet_avg - dry_avg).alias("effect"))


def rain_effect_matched(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """What rain or snow itself adds to hourly pay, comparing each wet trip with like trips in dry hours."""
    precip = F.col("precip")
    hours = weather_rows(spark, data_dir).groupBy(F.col("datetime").alias("hour")).agg(
        F.when(F.max(precip) > 0, True).when(F.bool_and(F.coalesce(precip == 0, F.lit(False))), False).alias("wet")).where("wet IS NOT NULL")
    lookup = read_zone_lookup(spark, table_path(data_dir, "taxi_zones")).select(F.col("LocationID").alias("PULocationID"), "service_zone")
    trips = curated_trips(spark, data_dir).withColumns({"pickup_date": F.to_date("pickup_datetime"), "hour": hour_bucket(F.col("pickup_datetime"))})
    trips = flag_holiday(trips.join(bounded_broadcast(hours), "hour"), holiday_calendar(spark, data_dir))
    trips = trips.join(bounded_broadcast(lookup), "PULocationID", "left")
    like = ["hvfhs_license_num", "PULocationID", "day_of_week", "hour_of_day", "is_public_holiday"]
    return matched_effect(trips, "service_zone", like, "pickup_date", days)
