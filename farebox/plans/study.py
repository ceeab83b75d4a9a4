"""The whole study in one job: curate once, then analyse and model the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import aggregates as agg
from farebox.plans.curate import raw_trips
from farebox.plans.features import read_features, store_features, stored_frame
from farebox.plans.model import fit_and_score
from farebox.plans.report import write_summaries
from farebox.session import shared_dir


def earnings_study(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the curated table, then every summary, map layer, model prediction and label; returns the headline figures.

    Below ``output`` the folder ``curated`` holds the trips by month, ``summaries`` the summaries and
    map layers, and ``predictions`` what both models predict for the test month. A rerun replaces them all.
    Headlines: the share of raw trips kept, the three best-paying zones, mean pay by hour of day, the median
    of each service, and the error of both models.
    """
    base = output or f"{shared_dir(spark)}/farebox/study"
    kept = store_features(spark, data_dir, f"{base}/curated").count()
    table = read_features(spark, f"{base}/curated")
    write_summaries(spark, data_dir, table, f"{base}/summaries")
    run = fit_and_score(*stored_frame(table), save=f"{base}/predictions")

    summary = lambda name: spark.read.parquet(f"{base}/summaries/{name}")
    raw = raw_trips(spark, data_dir).count()
    rows = [("kept", "trips", kept / raw if raw else None)]
    rows += [("top_zone", str(r["PULocationID"]), r["value"]) for r in summary("top_earning_zones").collect()]
    rows += [("hour", str(r["hour_of_day"]), r["mean"]) for r in
             agg.mean_by(table, ["hour_of_day"], mean_name="mean").where(F.col("hour_of_day").isNotNull()).collect()]
    rows += [("service_median", r["service"], r["median"]) for r in summary("service_boxplot").collect()]
    rows += [(figure, model, found[figure]) for model, found in run.test_metrics.items() for figure in ("rmse", "r2")]
    return spark.createDataFrame(rows, "headline string, item string, value double")
