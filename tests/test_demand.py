"""Forecasts, shifts, neighbours, alerts and trips under way against plain Python, and jobs that run twice."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators.series import level_periods, seasonal_forecast
from farebox.plans import alerts, curate, demand, neighbours, report, store
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_of_every_zone(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = demand.zone_hour_forecast(spark, data_dir).toPandas()
    trips = curate.clean_trips(spark, data_dir).select("PULocationID", "pickup_datetime").toPandas()
    hours = (trips["pickup_datetime"] - demand.START).dt.total_seconds() // 3600
    assert len(got) == trips["PULocationID"].nunique() * 720
    for zone, rows in itertools.islice(got.sort_values("pickup_hour").groupby("PULocationID"), 0, None, 9):
        x = np.bincount(hours[trips["PULocationID"] == zone].astype(int), minlength=214 * 24)
        level = x[:168].mean()
        season = {t: x[t] - level for t in range(168)}
        for t in range(168, 4416):
            new = 0.01 * (x[t] - season[t - 168]) + 0.99 * level
            season[t] = 0.1 * (x[t] - new) + 0.9 * season[t - 168]
            level = new
        same_hour = [4416 - 168 + i % 168 for i in range(720)]
        assert np.allclose(rows["forecast"], [max(0, level + season[t]) for t in same_hour])
        assert list(rows["last_week"]) == [x[t] for t in same_hour] and list(rows["trips"]) == list(x[4416:])


def test_forecast_repeats_a_pure_season():
    week = np.arange(168) % 24
    assert np.allclose(seasonal_forecast(np.tile(week, 5), 200), np.tile(week, 2)[:200])


def test_periods_have_the_lowest_cost():
    rng = np.random.default_rng(5)
    for penalty in (0.0, 0.5, 4.0):
        y = rng.integers(0, 4, 12).astype(float)
        cost = lambda begins: sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(begins, [*begins[1:], 12], strict=True)) + penalty * (len(begins) - 1)
        every = [[0, *cuts] for n in range(4) for cuts in itertools.combinations(range(3, 10), n) if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, 12), strict=True))]
        assert cost(level_periods(y, penalty, 3)) == pytest.approx(min(map(cost, every)))
    assert level_periods(np.full(60, 7.0), 0.0) == [0]


def test_planted_shifts_are_found_to_the_day(spark):
    busy = lambda day: 20 if day < 80 else 60 if day < 150 else 35
    rows = [(1, day) for day in range(214) for _ in range(busy(day) + day % 7)] + [(2, day) for day in range(214)]
    trips = spark.createDataFrame(rows, "PULocationID int, day int").select("PULocationID", F.expr("TIMESTAMP_NTZ '2023-05-01 08:00:00' + make_dt_interval(day)").alias("pickup_datetime"))
    got = sorted((r["PULocationID"], r["start"], r["end"]) for r in demand.demand_periods(trips).collect())
    assert got == [(1, 0, 79), (1, 80, 149), (1, 150, 213), (2, 0, 213)]


def test_trips_over_many_hours_stay_under_way(spark):
    rows = [(1, "2023-05-01 10:30:00", "2023-05-01 14:00:00"), (1, "2023-05-01 10:45:00", "2023-05-01 11:15:00"),
            (1, "2023-05-01 11:15:00", "2023-05-01 11:30:00"), (1, "2023-05-01 12:00:00", "2023-05-01 12:00:00"), (2, "2023-05-01 10:00:00", None)]
    trips = spark.createDataFrame(rows, "PULocationID int, a string, b string").withColumns({c: F.col(c).cast("timestamp_ntz") for c in "ab"})
    got = sorted((r["busy_hour"].hour, r["peak_trips"], r["peak_time"].strftime("%H:%M"), r["avg_trips"]) for r in demand.under_way(trips, "a", "b").collect())
    assert got == [(10, 2, "10:45", 0.75), (11, 2, "11:00", 1.5), (12, 1, "12:00", 1.0), (13, 1, "13:00", 1.0)]


# ---------------------------------------------------------------- neighbours

def to_edges(points: np.ndarray, edges: np.ndarray) -> float:
    a, d = edges[None, :, 0], edges[None, :, 1] - edges[None, :, 0]
    along = np.clip(((points[:, None] - a) * d).sum(2) / np.maximum((d * d).sum(2), 1e-300), 0, 1)
    return float(np.sqrt(((points[:, None] - a - along[..., None] * d) ** 2).sum(2)).min())


def test_neighbours_among_all_pairs(spark, sf_small):
    outline = {}
    for r in spark.read.parquet(f"{sf_small}/zone_shapes.parquet").collect():
        outline.setdefault(r["LocationID"], []).extend((ring[i], ring[i + 1]) for polygon in r["geometry"] for ring in polygon for i in range(len(ring) - 1))
    edges = {zone: np.array(e) for zone, e in outline.items()}
    want = {}
    for a, b in itertools.combinations(sorted(edges), 2):
        apart = np.maximum(edges[a].min((0, 1)) - edges[b].max((0, 1)), edges[b].min((0, 1)) - edges[a].max((0, 1))).max()
        if apart <= 1000 and (gap := min(to_edges(edges[a][:, 0], edges[b]), to_edges(edges[b][:, 0], edges[a]))) <= 1000:
            want[a, b] = gap
    got = {(r["zone_a"], r["zone_b"]): r["gap_ft"] for r in neighbours.zone_neighbours(spark, sf_small).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-3 or got[k] == 0 for k in got)


def test_crossing_nested_and_hollow_zones(spark):
    box = lambda x, y, w, h: [[x, y], [x, y + h], [x + w, y + h], [x + w, y], [x, y]]
    shapes = [
        (1, [[box(0.0, 0.0, 9000.0, 9000.0), box(3000.0, 3000.0, 3000.0, 3000.0)]]),
        (2, [[box(4000.0, 4200.0, 500.0, 500.0)]]),  # in the hole
        (3, [[box(1000.0, 1000.0, 50.0, 50.0)]]),  # within
        (4, [[box(-100.0, 8000.0, 20000.0, 10.0)]]),  # across
        (5, [[box(9900.0, 0.0, 10.0, 10.0)], [box(30000.0, 0.0, 10.0, 10.0)]]),
        (None, [[box(0.0, 0.0, 10.0, 10.0)]]),
    ]
    rows = spark.createDataFrame([*shapes, shapes[0]], "LocationID int, geometry array<array<array<array<double>>>>")
    got = {(r["zone_a"], r["zone_b"]): r["gap_ft"] for r in neighbours.neighbours(rows, 1000.0).collect()}
    assert got == {(1, 2): 1000.0, (1, 3): 0.0, (1, 4): 0.0, (1, 5): 900.0}


# ---------------------------------------------------------------- jobs that run twice

def test_alerts_come_once_over_restarts(spark, sf_mid, tmp_path):
    raw = spark.read.parquet(f"{sf_mid}/hvfhv_trips.parquet").where("month(pickup_datetime) = 11")
    alerts.usual_demand(curate.clean_trips(spark, sf_mid).where("month < 11")).write.parquet(f"{tmp_path}/usual")
    for part in raw.randomSplit([0.4, 0.3, 0.3], seed=2):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        for _ in range(2):
            alerts.raise_alerts(spark, f"{tmp_path}/source", f"{tmp_path}/usual", f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    got = spark.read.parquet(f"{tmp_path}/alerts").collect()
    assert got and sorted(got) == sorted(alerts.stream_demand_alerts(spark, sf_mid).collect())


def test_second_run_leaves_one_copy(spark, sf_small, tmp_path):
    jobs = {"months": store.write_curated_months, "enriched": store.curate_trips, "rejected": curate.rejected_trips, "report": report.earnings_report}
    for name, job in jobs.items():
        path = f"{tmp_path}/{name}"
        size = lambda: sum(spark.read.parquet(p).count() for p in ([path] if name != "report" else [f"{path}/zone_demand", f"{path}/hourly_profile"]))
        job(spark, sf_small, output=path).collect()
        once = size()
        job(spark, sf_small, output=path).collect()
        assert size() == once > 0
