"""Hand-worked cases for the cleaning rules, trims, encoders and expressions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farebox.functions.earnings import earnings, earnings_per_hour
from farebox.functions.time import time_features
from farebox.operators import filters
from farebox.operators.encode import index_column, one_hot, vocabulary
from farebox.operators.enrich import flag_holiday
from farebox.operators.outliers import iqr_trim, iqr_trim_sequential
from farebox.operators.quantiles import (
    exact_order_statistics,
    exact_quantiles,
    interpolated_quantiles,
    value_at_rank,
)
from farebox.operators.standardise import zscore
from farebox.operators.aggregates import box_stats, equal_width_classes
from farebox.operators.models import metrics


def col(spark, values, name="x", dtype="double"):
    if dtype == "double":
        values = [None if v is None else float(v) for v in values]
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_window_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 5, 1),), (dt.datetime(2023, 12, 1),), (None,)], "pickup_datetime timestamp_ntz"
    )
    assert [r[0] for r in filters.filter_time_range(df).collect()] == [dt.datetime(2023, 5, 1)]


def test_zone_range_is_closed(spark):
    df = col(spark, [0, 1, 263, 264, None], "PULocationID", "bigint")
    assert sorted(r[0] for r in filters.filter_id_range(df).collect()) == [1, 263]


def test_plausibility_is_strict_except_tips(spark):
    rows = [(0.15, 100, 0.0, 10.0), (1.0, 60, 0.0, 10.0), (1.0, 100, 0.0, 3.0), (1.0, 100, 0.0, 10.0),
            (1.0, 100, None, 10.0)]
    df = spark.createDataFrame(rows, "trip_miles double, trip_time bigint, tips double, driver_pay double")
    assert filters.filter_plausible(df).count() == 1


def test_licence_match_is_exact(spark):
    df = col(spark, ["HV0003", "HV0005", "hv0003", "HV0003 ", "HV0004", None], "hvfhs_license_num", "string")
    assert sorted(r[0] for r in filters.filter_membership(df).collect()) == ["HV0003", "HV0005"]


def test_drop_columns_ignores_case_and_absent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Tolls int, keep int, dolocationid int")
    assert filters.drop_columns(df).columns == ["keep"]


def test_exact_quartiles_one_to_eight(spark):
    q = exact_quantiles(col(spark, range(1, 9)), "x")
    assert q.values == (2, 6)


def test_iqr_rule_worked_example(spark):
    df = col(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100])
    out, b = iqr_trim(df, "x", exact=True)
    assert (b.q1, b.q3) == (3, 7)
    assert b.multiplier == pytest.approx(0.9823, abs=1e-4)
    assert b.lower == 0.0 and b.upper == pytest.approx(10.929, abs=1e-3)
    assert sorted(r[0] for r in out.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_iqr_zero_spread_keeps_only_the_quartile(spark):
    out, b = iqr_trim(col(spark, [0.0] * 9 + [5.0]), "x", exact=True)
    assert (b.lower, b.upper) == (0.0, 0.0)
    assert out.count() == 9


def test_iqr_empty_input_gives_empty_output(spark):
    out, b = iqr_trim(col(spark, []), "x", exact=True)
    assert out.count() == 0 and b.lower is None


def test_sequential_trim_refits_on_survivors(spark):
    df = spark.createDataFrame([(float(i), float(i % 5)) for i in range(1, 50)] + [(500.0, 1.0)], "a double, b double")
    out, bounds = iqr_trim_sequential(df, ["a", "b"], exact=True)
    assert bounds[1].rows == bounds[0].rows - 1
    assert out.where("a = 500").count() == 0


def test_exact_paths_agree_on_skewed_values(spark):
    values = [0.0] * 700 + [float(i) / 7 for i in range(300)] + [1e6, -3.0]
    df = col(spark, values)

    def ranks(n):
        return [1, n // 4, n // 2, n, max(1, math.ceil(0.75 * n))]

    s = sorted(values)
    want = tuple(s[r - 1] for r in ranks(len(values)))
    assert exact_order_statistics(df, "x", (0.0, 0.25, 0.5, 1.0, 0.75), ranks, max_bracket_values=2).values == want
    assert tuple(value_at_rank(df, "x", r, k=64, max_values=3) for r in ranks(len(values))) == want
    assert exact_quantiles(df, "x", (0.25, 0.5, 0.75)).values == tuple(
        s[max(1, math.ceil(p * len(s))) - 1] for p in (0.25, 0.5, 0.75)
    )


def test_a_rank_is_found_from_any_bracket(spark):
    df = spark.range(1, 3001).selectExpr("cast(id % 1000 as double) AS x")
    for lo, hi in ((900.0, 950.0), (10.0, 20.0), (None, 5.0), (2000.0, None), (500.0, 500.0)):
        assert value_at_rank(df, "x", 1500, lo, hi, k=64, max_values=3) == 499.0


def test_zscores(spark):
    out, m = zscore(col(spark, [1.0, 2.0, 3.0]), "x")
    assert sorted(r[1] for r in out.collect()) == [-1.0, 0.0, 1.0]
    out, m = zscore(col(spark, [4.0, 4.0, 4.0]), "x")
    assert [r[1] for r in out.collect()] == [None, None, None]


def test_category_order_and_one_hot(spark):
    df = col(spark, [2, 10, 7, 7, 3], "v", "int")
    vocab = vocabulary(df, ["v"])
    order = [r["value"] for r in vocab.orderBy("category_index").collect()]
    assert order == ["7", "10", "2", "3"]
    enc = index_column(df, vocab, "v", "idx").select("v", one_hot(F.col("idx"), 4).alias("vec"))
    vecs = {r["v"]: r["vec"] for r in enc.collect()}
    assert vecs[7] == [1.0, 0.0, 0.0] and vecs[3] == [0.0, 0.0, 0.0]


def test_unseen_category_raises(spark):
    vocab = vocabulary(col(spark, [1, 2], "v", "int"), ["v"])
    with pytest.raises(Exception):
        index_column(col(spark, [5], "v", "int"), vocab, "v", "idx").collect()
    assert index_column(col(spark, [5], "v", "int"), vocab, "v", "idx", handle_invalid="skip").count() == 0


def test_time_features(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 5, 1, 8, 30),)], "pickup_datetime timestamp_ntz")
    r = df.select(*[c.alias(k) for k, c in time_features().items()]).first()
    assert (r.day_of_week, r.hour_of_day, r.month) == (2, 8, 5)
    assert r.pickup_hour == dt.datetime(2023, 5, 1, 8, 0) and r.pickup_date == dt.date(2023, 5, 1)


def test_time_features_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),)], "pickup_datetime timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(time_features()["pickup_hour"].alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.h == dt.datetime(2023, 3, 12, 2, 0)


def test_earnings_and_rounding(spark):
    df = spark.createDataFrame(
        [(10.0, 2.0, 1800), (1.005, 0.0, 3600), (0.285, 0.0, 3600), (5.0, 1.0, 0)],
        "driver_pay double, tips double, trip_time bigint",
    )
    out = df.select(
        earnings(F.col("driver_pay"), F.col("tips")).alias("e"),
        earnings_per_hour(F.col("driver_pay"), F.col("tips"), F.col("trip_time")).alias("r"),
    ).collect()
    assert (out[0].e, out[0].r) == (12.0, 24.0)
    assert out[1].e == 1.01 and out[2].e == 0.29
    assert out[3].r is None


def test_holiday_flag(spark):
    cal = spark.createDataFrame([(dt.date(2023, 7, 4),), (dt.date(2023, 7, 4),), (None,)], "holiday_date date")
    trips = spark.createDataFrame([(dt.date(2023, 7, 4),), (dt.date(2023, 7, 5),), (None,)], "pickup_date date")
    got = {r.pickup_date: r.is_public_holiday for r in flag_holiday(trips, cal).collect()}
    assert got == {dt.date(2023, 7, 4): 1, dt.date(2023, 7, 5): 0, None: None}
    assert flag_holiday(trips, cal).count() == trips.count()


def test_box_stats(spark):
    df = spark.createDataFrame([("s", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "g string, x double")
    r = box_stats(df, "g", "x").first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 8.0, 1)


def test_interpolated_quantiles(spark):
    q = interpolated_quantiles(col(spark, [1.0, 2.0, 3.0, 4.0]), "x", (0.5, 0.25))
    assert q.values == (2.5, 1.75)


def test_equal_width_classes(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 3.0), (3, 6.0), (4, None)], "id int, v double")
    got = {r.id: r.class_no for r in equal_width_classes(df, "v").collect()}
    assert got == {1: 1, 2: 4, 3: 6, 4: None}
    same = spark.createDataFrame([(1, 2.0), (2, 2.0)], "id int, v double")
    assert {r.class_no for r in equal_width_classes(same, "v").collect()} == {1}


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "earnings double, prediction double")
    m = metrics(df, "earnings")
    assert m["rmse"] == pytest.approx(0.57735, abs=1e-5) and m["r2"] == pytest.approx(0.5)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "earnings double, prediction double")
    assert metrics(const, "earnings")["r2"] is None


def test_ingest_fails_on_zone_id_beyond_32_bits(spark):
    from farebox.schema import RAW_TRIPS
    from farebox.sources.trips import conform

    ok = spark.createDataFrame([(140,), (None,)], "PULocationID bigint")
    assert [r[0] for r in conform(ok, RAW_TRIPS).select("PULocationID").collect()] == [140, None]
    bad = spark.createDataFrame([(2**40,)], "PULocationID bigint")
    with pytest.raises(Exception, match="32-bit"):
        conform(bad, RAW_TRIPS).select("PULocationID").collect()
    with pytest.raises(ValueError, match="declared"):
        conform(ok, RAW_TRIPS, strict=True)


def test_full_sketch_and_bracket_paths_agree(spark):
    import random

    rng = random.Random(5)
    values = [float(rng.choice([0, 0, 0, 1, 2, 3]) + rng.randint(0, 40) / 8) for _ in range(5000)] + [None] * 30
    df = col(spark, values).repartition(7)
    s = sorted(v for v in values if v is not None)
    want = tuple(s[max(1, math.ceil(p * len(s))) - 1] for p in (0.25, 0.75))
    assert exact_quantiles(df, "x").values == want


def test_two_level_sketch_merge(spark):
    from farebox.operators.quantiles import sketch_quantiles

    df = col(spark, range(1, 2001)).repartition(16)
    one = sketch_quantiles(df, "x", (0.25, 0.75), k=4096)
    two = sketch_quantiles(df, "x", (0.25, 0.75), k=4096, groups=4)
    assert one.values == two.values == (500.0, 1500.0)
    assert (two.rows, two.n) == (2000, 2000)


def test_box_stats_match_numpy(spark):
    import random

    import numpy as np

    rng = random.Random(9)
    rows = [("a" if i % 3 else "b", round(rng.gauss(4, 1), 3)) for i in range(3000)] + [("a", 40.0), ("b", None)]
    got = {r["g"]: r for r in box_stats(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()}
    for g, r in got.items():
        xs = np.array([v for k, v in rows if k == g and v is not None])
        q1, median, q3 = np.percentile(xs, [25, 50, 75])
        inside = xs[(xs >= q1 - 1.5 * (q3 - q1)) & (xs <= q3 + 1.5 * (q3 - q1))]
        assert tuple(r)[2:5] == pytest.approx((q1, median, q3), rel=1e-12)
        assert (r["n"], r["whisker_low"], r["whisker_high"], r["outliers"]) == (len(xs), inside.min(), inside.max(), len(xs) - len(inside))


def test_box_stats_keep_every_group_with_values(spark):
    df = spark.range(3000).select(F.col("id").alias("g"), F.when(F.col("id") % 50 == 0, 1.5).alias("x"))
    assert box_stats(df, "g", "x").count() == 60


def test_lowest_value_is_in_the_first_class(spark):
    df = spark.createDataFrame([(0.1 + 0.2,), (0.3,), (0.9,), (None,)], "x double")
    assert [r["class_no"] for r in equal_width_classes(df, "x").orderBy("x").collect()] == [None, 1, 1, 6]


def test_marker_label_rounds_shortest_text_half_up(spark):
    from farebox.functions.labels import marker_label

    df = spark.createDataFrame([("Zöne ", 1.005), ("A/B", 4.185), ("C", 3.0), ("D", 2.675)], "z string, v double")
    got = [r[0] for r in df.select(marker_label(F.col("z"), F.col("v"))).collect()]
    assert got == ["Zöne  -> 1.01", "A/B -> 4.19", "C -> 3.00", "D -> 2.68"]
