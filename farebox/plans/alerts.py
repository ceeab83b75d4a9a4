"""Demand alerts: a zone's pickups in an hour exceed what is usual there at that time of the week."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farebox import presets
from farebox.functions.time import hour_bucket
from farebox.operators.joins import bounded_broadcast
from farebox.plans.curate import clean_trips
from farebox.plans.live import trip_files
from farebox.session import run_dir
from farebox.streaming.trips import clean_stream, run_to_end

ZONE, SLOT = "PULocationID", ["day_of_week", "hour_of_day"]


def usual_demand(trips: DataFrame, start: str = presets.WINDOW_START, end: str = presets.TEST_START,
                 deviations: float = 3.0, least: int = 3) -> DataFrame:
    """Per zone, weekday and hour with any trips in [start, end): the ``usual`` count and the count ``alert_at`` which to alert.

    The latter is the first whole number above the mean plus ``deviations`` sample deviations, at least ``least``. Hours without trips count as 0.
    """
    hours = trips.sparkSession.sql(f"SELECT explode(sequence(TIMESTAMP_NTZ '{start}', TIMESTAMP_NTZ '{end}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS t")
    slots = hours.groupBy(F.dayofweek("t").alias(SLOT[0]), F.hour("t").alias(SLOT[1])).agg(F.count(F.lit(1)).alias("n"))
    counts = trips.groupBy(ZONE, *SLOT, F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("x"))
    sums = counts.groupBy(ZONE, *SLOT).agg(F.sum("x").alias("total"), F.sum(F.col("x") * F.col("x")).alias("squares")).join(slots, SLOT)
    n, total = F.col("n"), F.col("total")
    usual = total / n
    limit = usual + deviations * F.sqrt((n * F.col("squares") - total * total) / (n * (n - 1)))
    return sums.select(ZONE, *SLOT, usual.alias("usual"), F.greatest(F.floor(limit) + 1, F.lit(least)).cast("long").alias("alert_at"))


def raise_alerts(spark: SparkSession, source: str, usual: str, alerts: str, checkpoint: str, least: int = 3, max_files: int = 1000) -> None:
    """Append an alert to the table ``alerts`` as soon as a zone's pickups in an hour of the test month reach their limit.

    Reads the trip files that are new under ``source``, and the limits stored at ``usual``. Every zone and hour keeps its count as
    state, so late trips count too and an alert comes once, also after a restart from the same ``checkpoint``.
    """
    key = [ZONE, "pickup_hour", "usual", "alert_at"]

    def count(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else 0
        now = before + sum(map(len, batches))
        state.update((now,))
        if before < group[3] <= now:
            yield pd.DataFrame([group], columns=key)

    trips = clean_stream(spark, source, max_files).where(F.col("month") == presets.TEST_MONTH)
    limits = trips.join(bounded_broadcast(spark.read.parquet(usual)), [ZONE, *SLOT], "left").select(
        ZONE, hour_bucket(F.col("pickup_datetime")).alias("pickup_hour"), F.coalesce("usual", F.lit(0.0)).alias("usual"),
        F.coalesce("alert_at", F.lit(least).cast("long")).alias("alert_at"))
    reached = limits.groupBy(*key).applyInPandasWithState(
        count, f"{ZONE} int, pickup_hour timestamp_ntz, usual double, alert_at long", "n long", "append", GroupStateTimeout.NoTimeout)
    run_to_end(reached.writeStream.format("parquet").option("path", alerts).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what demand is usual from May to October, then watch the trips of November arrive."""
    base = run_dir(spark, "demand-alerts")
    known = clean_trips(spark, data_dir).where(F.col("month").between(*presets.TRAIN_MONTHS))
    usual_demand(known).write.parquet(f"{base}/usual")
    raise_alerts(spark, trip_files(data_dir), f"{base}/usual", f"{base}/alerts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/alerts")
