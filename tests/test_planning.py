"""Travel times and shifts against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cache

import pytest

from farebox.plans.curate import curated_trips
from farebox.plans.planning import shift_earnings, travel_times


def test_rare_hours_take_the_times_of_the_day(spark):
    rows = [(1, 2, 8, t) for t in range(100, 121)] + [(1, 2, 9, 500), (1, 2, 9, 500), (1, 264, 9, 70), (1, None, 9, 70)]
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, hour_of_day int, trip_time long")
    got = {r["hour_of_day"]: tuple(r)[3:] for r in travel_times(trips, least=20).collect()}
    assert got == {8: (21, 110.0, 118.0, "hour"), 9: (2, 111.0, pytest.approx(119.8), "day")}
    assert travel_times(trips.limit(0)).count() == 0


def test_shifts_against_a_search_trip_by_trip(spark, sf_small):
    trips = curated_trips(spark, sf_small, keep=["DOLocationID", "request_datetime"])
    offers, zones = defaultdict(list), set()
    for r in trips.collect():
        wait = math.floor(r["pickup_datetime"].timestamp()) - math.floor(r["request_datetime"].timestamp())
        inside = r["DOLocationID"] is not None and 1 <= r["DOLocationID"] <= 263
        seconds = (wait if 0 <= wait <= 3600 else 0) + r["trip_time"] * (1 if inside else 2)
        to = r["DOLocationID"] if inside else r["PULocationID"]
        offers[r["PULocationID"], r["hour_of_day"]].append((to, max(1, math.floor(seconds / 900 + 0.5)), r["driver_pay"] + r["tips"]))
        zones |= {r["PULocationID"], to}

    @cache
    def worth(zone: int, start: int, slots: int) -> float:
        if slots <= 0:
            return 0.0
        choices = offers.get((zone, (start + (12 - slots) // 4) % 24))
        if not choices:
            return worth(zone, start, slots - 1)
        return sum(pay + worth(to, start, slots - taken) for to, taken, pay in choices) / len(choices)

    got = {(r["PULocationID"], r["start_hour"]): r["expected_earnings"] for r in shift_earnings(trips, hours=3).collect()}
    assert got == {(z, h): pytest.approx(worth(z, h, 12)) for z in zones for h in range(24)}
