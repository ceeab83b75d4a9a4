"""Model comparisons and live estimates on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from farebox.operators import models as m
from farebox.plans import curate, estimates, model


def test_live_estimates_count_every_trip_once_across_a_restart(spark, sf_small, tmp_path):
    estimates.fit_estimator(spark, sf_small).write().overwrite().save(str(tmp_path / "model"))
    raw, source = curate.raw_trips(spark, sf_small), str(tmp_path / "source")
    score = lambda: estimates.score_arrivals(spark, sf_small, source, str(tmp_path / "model"), str(tmp_path / "out"))
    late = F.xxhash64("pickup_datetime") % 2 == 0
    raw.where(~F.coalesce(late, F.lit(False))).write.parquet(source)
    part = score().agg(F.sum("scored_rows")).first()[0]
    raw.where(late).write.mode("append").parquet(source)
    score()
    got = score().agg(F.sum("scored_rows"), F.sum(F.col("scored_rows") * F.col("avg_earnings"))).first()
    aside = spark.read.parquet(str(tmp_path / "out" / "set_aside"))
    november = curate.join_hourly(curate.clean_trips(spark, sf_small).where("month = 11"), curate.weather_rows(spark, sf_small))
    rows, earned = november.agg(F.count("*"), F.sum("earnings")).first()
    aside_rows, aside_earned = aside.agg(F.count("*"), F.coalesce(F.sum("earnings"), F.lit(0.0))).first()
    assert 0 < part < got[0] and got[0] + aside_rows == rows
    assert got[1] + aside_earned == pytest.approx(earned)
