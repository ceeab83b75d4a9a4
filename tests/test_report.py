"""The analysis job and the distance bands add up to the trips they summarise."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.plans import analyse, maps, report
from farebox.plans.curate import curated_trips


def test_report_writes_every_summary_and_layer(spark, sf_small):
    rows = {r["summary"]: r["rows"] for r in report.earnings_report(spark, sf_small).collect()}
    zones = maps.dedupe_zone_shapes(spark, sf_small).count()
    assert rows["zone_earnings_map"] == rows["zone_demand_map"] == zones
    assert rows["top_earning_zones"] == 3 and rows["zone_classes"] == rows["zone_earnings"] == rows["zone_demand"]


def test_distance_bands_hold_every_trip(spark, sf_small):
    bands = analyse.earnings_by_distance_band(spark, sf_small).collect()
    trips = curated_trips(spark, sf_small).where("trip_miles >= 2 AND trip_miles < 3 AND hvfhs_license_num = 'HV0003'")
    n, mean = trips.agg(F.count("*"), F.avg("earnings_per_hour")).first()
    band = next(r for r in bands if (r["from_mile"], r["service"]) == (2, "Uber"))
    assert band["trips"] == n and abs(band["avg_earnings_per_hour"] - mean) < 1e-9
    assert sum(r["trips"] for r in bands) == curated_trips(spark, sf_small).count()


def test_earnings_map_classes_start_at_one(spark, sf_small):
    classes = {r["class_no"] for r in maps.zone_earnings_map(spark, sf_small).collect()} - {None}
    assert min(classes) == 1 and max(classes) == 6
