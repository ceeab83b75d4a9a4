"""Zone communities, stored route summaries and input checks on rows made up for the tests and on whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import audit, curate, routes
from tests.compare import duck
from tests.conftest import data_root


def test_planted_communities_are_found():
    groups = [(3, 5, 8), (4, 9), (20, 21, 22, 30)]
    links = {(a, b): 50 for g in groups for i, a in enumerate(g) for b in g[i + 1 :]}
    links |= {(5, 9): 3, (8, 20): 2, (4, 30): 1}
    assert routes.communities(links) == {z: g[0] for g in groups for z in g}


def test_communities_of_all_trips(spark, sf_small):
    rows = routes.zone_communities(spark, sf_small).collect()
    community = {r["zone_id"]: r["community"] for r in rows}
    assert community == {r["zone_id"]: r["community"] for r in routes.zone_communities(spark, sf_small).collect()}
    trips = curate.clean_trips(spark, sf_small, keep=["DOLocationID"]).select("PULocationID", "DOLocationID").collect()
    trips = [(a, b) for a, b in trips if b is not None and 1 <= b <= 263 and a != b]
    assert community.keys() == {z for t in trips for z in t}
    for r in rows[::25]:
        own = [t for t in trips if r["zone_id"] in t]
        assert r["inside_share"] == pytest.approx(sum(community[a] == community[b] for a, b in own) / len(own))
        assert community[r["community"]] == r["community"] <= r["zone_id"]


def test_months_summarised_apart_compare_alike(spark, sf_mid, tmp_path):
    trips = curate.clean_trips(spark, sf_mid, keep=["DOLocationID"])
    for months in ([5, 6, 7], [8, 10], [9], [11], [6]):
        routes.summarise_routes(trips.where(F.col("month").isin(months)), str(tmp_path / "apart"))
    got = routes.compare_months(spark.read.parquet(str(tmp_path / "apart")))
    want = routes.distinct_routes_by_month(spark, sf_mid, output=str(tmp_path / "whole"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_a_missing_month_has_no_routes(spark, tmp_path):
    trips = spark.createDataFrame([(5, 1, 1), (7, 1, 1), (7, 1, 2), (8, 1, 2), (8, 2, 1), (8, 2, None)], "month int, PULocationID int, DOLocationID int")
    routes.summarise_routes(trips, str(tmp_path / "r"))
    got = sorted(map(tuple, routes.compare_months(spark.read.parquet(str(tmp_path / "r"))).collect()))
    assert got == [(5, 1, None, None, None), (7, 2, 2, 0, 0), (8, 2, 1, 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_checks_of_all_inputs(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    got = {(r["table_name"], r["check_name"]): r["failures"] for r in audit.audit_inputs(spark, data_dir, output=str(tmp_path / "failing")).collect()}
    one = lambda sql: duck(data_dir).execute(sql).fetchone()[0]
    count = lambda rest: one(f"SELECT count(*) FROM {rest}")
    assert got["hvfhv_trips", "repeated_row"] == count("hvfhv_trips") - count("(SELECT DISTINCT * FROM hvfhv_trips)")
    listed = "(SELECT LocationID FROM taxi_zones)"
    assert got["hvfhv_trips", "unknown_zone"] == count(f"hvfhv_trips WHERE PULocationID NOT IN {listed} OR DOLocationID NOT IN {listed}")
    assert got["hvfhv_trips", "end_before_start"] == count("hvfhv_trips WHERE dropoff_datetime < pickup_datetime")
    assert got["hvfhv_trips", "duration"] == count("hvfhv_trips WHERE abs(trip_time - epoch(dropoff_datetime - pickup_datetime)) > 1")
    assert got["holidays", "no_date"] == count("holidays WHERE Date IS NULL")
    assert got["holidays", "repeated_date"] == one("SELECT count(Date) - count(DISTINCT Date) FROM holidays")
    assert got["taxi_zones", "no_shape"] == count("taxi_zones WHERE LocationID BETWEEN 1 AND 263 AND LocationID NOT IN (SELECT LocationID FROM zone_shapes)")
    hours = curate.weather_hour_check(spark, data_dir).groupBy("issue").count().collect()
    assert {k[1]: n for k, n in got.items() if k[0] == "weather_hourly" and n} == {f"{r['issue']}_hour": r["count"] for r in hours}
    wrong = 0
    for r in spark.read.parquet(f"{data_dir}/zone_shapes.parquet").collect():
        ring_area = lambda p: abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(p, p[1:], strict=False))) / 2
        area = sum(ring_area(ring) * (-1 if i else 1) for polygon in r["geometry"] for i, ring in enumerate(polygon))
        wrong += abs(r["Shape_Area"] - area) > 0.001 * area
    assert got["zone_shapes", "area"] == wrong and len(got) == 10
    failing = spark.read.parquet(str(tmp_path / "failing"))
    assert failing.where("size(failed) = 0").count() == 0
    assert failing.where("array_contains(failed, 'duration')").count() == got["hvfhv_trips", "duration"]
